"""Streaming daily evaluation metrics for each model, computed from audit results."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets.audits import filter_attributed_audits
from tallyframe.functions.dates import utc_date
from tallyframe.operators.cleaning import drop_missing
from tallyframe.operators.evaluation import binary_scores
from tallyframe.streaming.deduplication import deduplicate_stream, state_on_disk
from tallyframe.streaming.sinks import upsert_table

SCORES = "scores"


def start_daily_scores(
    audits: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert confusion counts, accuracy and F1 by UTC day and model into ``scores``.

    Audits are deduplicated by audit_id. There is no watermark, so late data is never dropped.
    """
    keys = ["score_date", "model_name"]
    dated_audits = filter_attributed_audits(audits).withColumn(
        "score_date", utc_date("scored_at")
    )
    predictions = drop_missing(dated_audits, ["scored_at"]).select(
        "audit_id", *keys, "actual", "predicted"
    )
    deduplicated = deduplicate_stream(predictions, "audit_id")
    scores = binary_scores(deduplicated, "actual", "predicted", keys).drop("case_count")
    with state_on_disk(audits.sparkSession):
        return [upsert_table(scores, keys, output, SCORES, interval)]
