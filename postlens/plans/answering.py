"""Jobs over the table of model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import answers
from postlens.plans import inputs


def extract_json_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The first ``json`` code block of each model reply."""
    return answers.extract_blocks(inputs.agent_replies(spark, root))


def extract_agent_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's answer validated against the answer schema, with a display fallback."""
    return answers.validate_answers(inputs.agent_replies(spark, root))


def answer_citations(spark: SparkSession, root: str) -> DataFrame:
    """One row per post cited by each valid answer, in citation order."""
    return answers.explode_citations(inputs.agent_replies(spark, root))


def verify_answer_citations(spark: SparkSession, root: str) -> DataFrame:
    """Every citation checked against the posts table."""
    return answers.verify_citations(answer_citations(spark, root), inputs.posts(spark, root))


def grade_agent_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every reply graded against the rules for answers."""
    return answers.grade_answers(inputs.agent_replies(spark, root), inputs.posts(spark, root))
