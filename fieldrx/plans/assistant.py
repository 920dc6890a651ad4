"""Jobs about the reps' assistant: what it was asked and how it answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldrx.operators import cited_answers, metrics, questions, tool_choice
from fieldrx.plans.context import Context
from fieldrx.plans.metrics import field_model


def agent_tool_selection_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each version of the assistant picked the expected tools, and whether it got better than the one before."""
    raw = Context(spark, data_dir).raw
    return tool_choice.evaluate_versions(tool_choice.tool_choices(raw.rep_questions, raw.agent_tool_calls))


def plain_language_metric_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures that reps asked for in plain English, or why there is no answer."""
    ctx = Context(spark, data_dir).stage("golden")
    model = field_model(ctx)
    model.validate_keys()
    requests = ctx.publish(questions.metric_requests(ctx.raw.rep_questions, model), "work", "metric_requests")
    return questions.answer_requests(requests, model)


def copilot_agent_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep question answered from figures, notes or both, each statement with its source."""
    ctx = Context(spark, data_dir).stage("golden", "redacted", "clean_rx")
    asked = ctx.raw.rep_questions
    routed = ctx.publish(cited_answers.route_questions(asked), "work", "routed_questions")
    figures = cited_answers.find_figures(ctx.golden, ctx.trend, metrics.prescriber_product_trend(ctx.clean_rx, ctx.windows))
    figures = ctx.publish(figures, "work", "answer_figures")
    wanted = figures.select("notes").unionByName(routed.select("notes")).where("notes is not null")
    notes = ctx.facts.join(ctx.redacted, "note_id").join(ctx.notes.select("note_id", "region"), "note_id")
    notes = ctx.publish(cited_answers.find_notes(wanted, notes), "work", "answer_notes")
    model = field_model(ctx)
    plain = questions.answer_requests(questions.metric_requests(asked, model), model)
    tables = {measure.name: measure.table for measure in model.measures}
    return cited_answers.compose_answers(routed, figures, notes, cited_answers.state_figures(plain, tables))
