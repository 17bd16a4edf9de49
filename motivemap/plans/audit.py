"""Audit rule-based classifications against an LLM judge."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import (
    count_per_driver,
    sum_driver_columns,
    is_driver,
    top_driver,
    max_driver_value,
)
from motivemap.functions.prompts import audit_prompt
from motivemap.operators.app_keys import (
    join_on_app,
    prefilter_by_apps,
    require_unique_ids,
)
from motivemap.operators.selection import (
    AUDITS_PER_DRIVER,
    SEED,
    head_sample,
    random_sample,
)
from motivemap.operators.sequences import count_flips
from motivemap.operators.service_calls import (
    JUDGE_CONCURRENCY,
    Judge,
    StoredService,
    stored_judge,
)
from motivemap.operators.verdicts import (
    judged_driver,
    get_latest_replies,
    verdict_matches,
    with_verdicts,
)
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import AUDIT_LOG, LABELS, VERDICT
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import checkpoint, resolve_output_dir
from motivemap.sources.tables import DataDir, create_literal_table, read_table
from motivemap.taxonomy import DRIVERS, GENRE_METHOD

logger = logging.getLogger(__name__)


def audit_sample_head(
    spark: SparkSession, data_dir: DataDir, n: int = AUDITS_PER_DRIVER
) -> DataFrame:
    """Return the catalogue build's default audit sample: the first ``n`` apps per driver."""
    sample = _get_head_sample(Dataset(spark, data_dir), n)
    return sample.select("seq", "original_id", "title", "genre", *LABELS, "place")


def audit_sample_random(
    spark: SparkSession, data_dir: DataDir, n: int = AUDITS_PER_DRIVER, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` random apps per driver; ``weight`` is the inverse sampling probability."""
    apps = Dataset(spark, data_dir).classified
    # At most four rows. Counting seq lets both branches read the same columns and share a shuffle.
    driver_counts = apps.groupBy("motivational_driver").agg(
        F.expr("count(seq) AS n_apps")
    )
    sample = random_sample(apps, n, seed).join(
        F.broadcast(driver_counts), "motivational_driver"
    )
    return sample.selectExpr(
        "seq",
        "original_id",
        "motivational_driver",
        "place",
        f"n_apps / least(n_apps, {n}) AS weight",
    )


def audit_prompts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the judge prompt for every app, for a full catalogue audit."""
    apps = Dataset(spark, data_dir).classified
    return apps.select("seq", "original_id", *LABELS, audit_prompt().alias("prompt"))


def judge_calls(
    spark: SparkSession,
    data_dir: DataDir,
    judge: Judge,
    output_dir: str | None = None,
    concurrency: int = JUDGE_CONCURRENCY,
    retry_failed: bool = False,
) -> DataFrame:
    """Call ``judge`` for every app and overwrite the ``judge_replies`` table.

    The output is schema-compatible with the input table of the same name, so the audit reports
    can read it. When ``call_failed`` is true, ``response`` holds the error message. Responses are
    cached in ``judge_answers``, so a rerun sends only new prompts, plus previously failed ones
    if ``retry_failed`` is set.
    """
    output_path = resolve_output_dir(spark, output_dir, "judge")
    apps = Dataset(spark, data_dir).classified
    replies = call_judge(
        apps, stored_judge(judge, output_path, concurrency, retry_failed)
    ).selectExpr(
        "seq AS reply_id",
        "original_id",
        "answered_at AS replied_at",
        "response",
        "error IS NOT NULL AS call_failed",
    )
    return replace_table(replies, f"{output_path}/judge_replies")


def parse_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse every stored reply into labels, retaining rows that fail to parse."""
    verdicts = with_verdicts(read_table(spark, data_dir, "judge_replies"))
    return verdicts.select("reply_id", "original_id", "status", *VERDICT)


def audit_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the audit sample against stored replies and overwrite the ``audit_log`` table."""
    output_path = resolve_output_dir(spark, output_dir, "audit")
    audits = checkpoint(
        _evaluate_head_sample(Dataset(spark, data_dir)).select(*AUDIT_LOG)
    )
    audit_log = replace_table(require_unique_ids(audits), f"{output_path}/audit_log")
    logger.info(
        "Agreement between the judge and the rules: %s%%", agreement_percent(audit_log)
    )
    return audit_log


def agreement_rate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the judge's agreement rate on the audit sample, per driver and overall (``ALL``).

    A missing or unparseable reply counts as disagreement.
    """
    audits = _evaluate_head_sample(Dataset(spark, data_dir)).selectExpr(
        "explode(array(motivational_driver, 'ALL')) AS motivational_driver",
        "status",
        "audit_matched",
    )
    total_placeholder = create_literal_table(
        spark, [("ALL",)], {"motivational_driver": "string"}
    )
    return (
        audits.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("motivational_driver")
        .agg(
            F.expr("count(status) AS n_audited"),
            F.expr("count_if(audit_matched = 1) AS n_matched"),
            F.expr("count_if(status != 'parsed') AS n_errors"),
        )
        .selectExpr("*", "try_divide(100 * n_matched, n_audited) AS agreement_percent")
    )


def audit_confusion_matrix(
    spark: SparkSession, data_dir: DataDir | Dataset
) -> DataFrame:
    """Compute the confusion matrix of rule drivers against judge drivers for all judged apps.

    An unparseable reply counts as ``ERROR``, and a label outside the four drivers as ``OTHER``.
    """
    return (
        _get_judged_apps(Dataset.of(spark, data_dir))
        .withColumn("judge_driver", judged_driver())
        .groupBy(F.expr("motivational_driver AS rule_driver"), "judge_driver")
        .agg(F.expr("count(*) AS n_apps"))
        .selectExpr(
            "*", "n_apps / sum(n_apps) OVER (PARTITION BY rule_driver) AS row_share"
        )
    )


def audit_agreement_by_method(
    spark: SparkSession, data_dir: DataDir | Dataset
) -> DataFrame:
    """Estimate the agreement rate and number of disputed apps per classification method."""
    dataset = Dataset.of(spark, data_dir)
    return (
        join_on_app(dataset.classified, dataset.verdicts, "left")
        .groupBy("classification_method")
        .agg(
            F.expr("count(*) AS n_apps"),
            F.expr("count_if(status = 'parsed') AS n_judged"),
            F.count_if(verdict_matches()).alias("n_matched"),
        )
        .selectExpr("*", "try_divide(n_matched, n_judged) AS agreement")
        .selectExpr(
            "*",
            "sqrt(try_divide(agreement * (1 - agreement), n_judged)) AS standard_error",
            "(1 - agreement) * n_apps AS expected_disputed",
        )
    )


def judge_consensus(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each app's most-voted driver across repeated audits and its number of vote changes.

    Ties are broken by the most recent vote.
    """
    reply_id_exprs = {
        f"last_{name}": f"if(vote = '{name}', reply_id, NULL)" for name in DRIVERS
    }
    votes = (
        with_verdicts(read_table(spark, data_dir, "judge_replies"))
        .select(
            "original_id",
            "reply_id",
            F.when(is_driver("llm_driver"), F.col("llm_driver")).alias("vote"),
        )
        .selectExpr(
            "*",
            "1 AS n_replies",
            *[f"int(vote <=> '{name}') AS {name}" for name in DRIVERS],
            *[f"{expr} AS {name}" for name, expr in reply_id_exprs.items()],
        )
    )
    vote_structs = ", ".join(
        f"struct({name} AS votes, last_{name} AS last, '{name}' AS driver)"
        for name in DRIVERS
    )
    return (
        count_flips(
            votes,
            "reply_id",
            "vote",
            sums=["n_replies", *DRIVERS],
            maxima=list(reply_id_exprs),
        )
        .selectExpr("*", f"greatest({vote_structs}) AS winner")
        .selectExpr(
            "original_id",
            "n_replies",
            f"{' + '.join(DRIVERS)} AS n_votes",
            "if(winner.votes > 0, winner.driver, NULL) AS consensus_driver",
            "winner.votes AS n_agreeing",
            "n_flips",
        )
    )


def disputed_genres(
    spark: SparkSession, data_dir: DataDir, min_judged: int = 10
) -> DataFrame:
    """Compare each genre rule with the driver that the judge assigns most often.

    A rule is ``disputed`` if it has at least ``min_judged`` verdicts and a majority of them
    agree on a different driver.
    """
    is_disputed = f"""
        n_judged >= {min_judged} AND judge_driver != rule_driver AND 2 * n_judge_driver > n_judged
    """
    return (
        _get_judged_apps(Dataset(spark, data_dir))
        .filter(f"classification_method = '{GENRE_METHOD}'")
        .groupBy("genre", F.expr("motivational_driver AS rule_driver"))
        .agg(
            *count_per_driver("llm_driver"),
            F.expr("count_if(llm_driver = motivational_driver) AS n_agreed"),
        )
        .select(
            "genre",
            "rule_driver",
            sum_driver_columns().alias("n_judged"),
            "n_agreed",
            top_driver().alias("judge_driver"),
            max_driver_value().alias("n_judge_driver"),
        )
        .filter("n_judged > 0")
        .withColumn("disputed", F.expr(is_disputed))
    )


def call_judge(classified_apps: DataFrame, judge: StoredService) -> DataFrame:
    """Call the judge and return each app's ID, labels and ``response`` (reply or error message)."""
    columns = ("original_id", "title", "genre", *LABELS)
    replies = judge.ask(
        classified_apps.select("seq", *columns), audit_prompt(), "seq", columns
    )
    response = F.expr("coalesce(answer, 'LLM error: ' || error)")
    return replies.withColumn("response", response).drop("answer", "title", "genre")


def load_stored_replies(sample: DataFrame, dataset: Dataset) -> DataFrame:
    """Load the latest stored ``response`` for each app in a checkpointed ``sample``."""
    return get_latest_replies(prefilter_by_apps(dataset.table("judge_replies"), sample))


def evaluate_sample(sample: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the verdict and ``audit_matched`` (1 or 0). Expects at most one ``response`` per app."""
    joined = join_on_app(sample, replies.select("original_id", "response"), "left")
    return with_verdicts(joined).withColumn(
        "audit_matched", verdict_matches().cast("int")
    )


def agreement_percent(audit_log: DataFrame) -> float | None:
    """Return the percentage of matching audits, or None if the log is empty."""
    return audit_log.agg(F.expr("100 * avg(audit_matched)")).first()[0]


def _get_head_sample(dataset: Dataset, n: int = AUDITS_PER_DRIVER) -> DataFrame:
    sample = head_sample(dataset.classified, n).select(
        "seq", "original_id", *LABELS, "place"
    )
    return dataset.with_texts(sample, "title", "genre")


def _evaluate_head_sample(dataset: Dataset) -> DataFrame:
    sample = checkpoint(_get_head_sample(dataset))
    return evaluate_sample(sample, load_stored_replies(sample, dataset))


def _get_judged_apps(dataset: Dataset) -> DataFrame:
    return join_on_app(dataset.classified_in("judge_replies"), dataset.verdicts)
