"""Scoring checked requests: one stateless projection shared by batch and stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.config import DEFAULT_CONTRACT, InputContract
from tabgate.functions.text import strip_ws
from tabgate.operators.features import Preprocessor
from tabgate.operators.model import LogisticModel, score

RESULT_COLUMNS = ["request_id", "received_at", "caller", "accepted", "reasons",
                  "prediction", "probability", "p_positive"]


def score_checked(pre: Preprocessor, model: LogisticModel, checked: DataFrame,
                  contract: InputContract = DEFAULT_CONTRACT) -> DataFrame:
    """Add prediction, probability and p_positive to accepted rows (nulls when rejected).

    String inputs are stripped before encoding; an unseen category encodes
    as all zeros. Also adds ``log_id``, a stable hash of the request id and
    arrival time, so a replayed row gets the same log id.
    """
    stripped = checked.select(*[
        strip_ws(F.col(c)).alias(c) if c in contract.string_fields else F.col(c) for c in checked.columns])
    scored = score(pre, model, stripped)
    ok = F.col("accepted")
    return scored.select(
        *[c for c in checked.columns if c not in ("prediction", "probability", "p_positive")],
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("probability")).alias("probability"),
        F.when(ok, F.col("p_positive")).alias("p_positive"),
        F.xxhash64("request_id", "received_at").alias("log_id"))
