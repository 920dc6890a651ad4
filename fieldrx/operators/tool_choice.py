"""How well an assistant chooses its tools, per version, against what reviewers expect.

A question counts once per version that answered it. Repeated calls of a tool
count once, names are compared without case or spaces, and a version that used
no tool chose the empty set, which is right where none is expected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.text import strip_ws


def tool_choices(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """``question_id, agent_version, expected, called, exact`` for reviewed questions; the sets are arrays without repeats."""
    name = F.lower(strip_ws("tool_name"))
    called = calls.where("agent_version is not null").groupBy("question_id", "agent_version").agg(
        F.collect_set(F.when(name != "", name)).alias("called"))
    reviewed = questions.where("expected_tools is not null").groupBy("question_id").agg(F.min("expected_tools").alias("_e")).select(
        "question_id", F.array_distinct(F.transform(F.array_compact("_e"), lambda t: F.lower(strip_ws(t)))).alias("expected"))
    exact = (F.size("expected") == F.size("called")) & (F.size(F.array_except("expected", "called")) == 0)
    return reviewed.join(called, "question_id").withColumn("exact", exact)


def sign_test(better: Column, worse: Column) -> Column:
    """Two-sided exact p-value that changes for the better and for the worse are equally likely; 1 without any change, NULL for NULL counts.

    Terms of the binomial sum follow from each other as logarithms, so large counts don't underflow.
    """
    n, least = (better + worse).cast("double"), F.least(better, worse).cast("int")
    start = F.struct((-n * F.log(F.lit(2.0))).alias("term"), F.exp(-n * F.log(F.lit(2.0))).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(least > 0, F.sequence(F.lit(1), least)).otherwise(F.array().cast("array<int>"))
    p_value = F.least(F.lit(1.0), 2 * F.aggregate(steps, start, add, lambda state: state["total"]))
    return F.when(n.isNotNull(), p_value)


def evaluate_versions(choices: DataFrame) -> DataFrame:
    """One row per version and tool, and one per version over all tools (``tool`` is NULL).

    Precision is the share of called tools that were expected, recall the share
    of expected ones that were called; both are NULL without a case. Rows over
    all tools also tell in how many questions the whole set was right, and
    compare the version with the one before it on the questions both answered:
    ``better`` and ``worse`` count where only one of them was right.
    """
    each = choices.select("agent_version", "question_id", "expected", "called", "exact",
                          F.explode_outer(F.array_union("expected", "called")).alias("tool"))
    wanted, used = F.array_contains("expected", F.col("tool")), F.array_contains("called", F.col("tool"))
    tools = each.where("tool is not null").groupBy("agent_version", "tool").agg(
        F.count_if(wanted).alias("expected"), F.count_if(used).alias("called"), F.count_if(wanted & used).alias("correct"))
    whole = choices.groupBy("agent_version").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("exact").alias("all_right"), F.sum(F.size("expected")).alias("expected"),
        F.sum(F.size("called")).alias("called"), F.sum(F.size(F.array_intersect("expected", "called"))).alias("correct"))
    versions = choices.select("agent_version").distinct().withColumn(
        "previous", F.lag("agent_version").over(Window.orderBy("agent_version"))).where("previous is not null")
    before = choices.select("question_id", F.col("agent_version").alias("previous"), F.col("exact").alias("_before"))
    paired = choices.join(F.broadcast(versions), "agent_version").join(before, ["question_id", "previous"]).groupBy("agent_version").agg(
        F.count_if(F.col("exact") & ~F.col("_before")).alias("better"), F.count_if(~F.col("exact") & F.col("_before")).alias("worse"))
    rows = whole.join(paired, "agent_version", "left").withColumn("p_value", sign_test(F.col("better"), F.col("worse"))).unionByName(
        tools, allowMissingColumns=True)
    return rows.select(
        "agent_version", "tool", "questions", "all_right", "expected", "called", "correct",
        F.try_divide("correct", "called").alias("precision"), F.try_divide("correct", "expected").alias("recall"),
        "better", "worse", "p_value")
