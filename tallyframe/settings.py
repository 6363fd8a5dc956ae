"""Size thresholds for plan selection and memory safety, each overridable in the session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class Limit:
    """An integer limit defined by a Spark config key and a default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = Limit("spark.tallyframe.broadcastBytes", 128 * _MEBIBYTE)

# Maximum uncompressed size of a group in an aggregated table that is sorted in a single task.
SORTED_GROUP_BYTES = Limit("spark.tallyframe.sortedGroupBytes", 8 * _MEBIBYTE)

# Maximum rows per join key sent to a single task in a shuffle join.
JOIN_KEY_ROWS = Limit("spark.tallyframe.joinKeyRows", 1_000_000)

# Maximum number of classes in a label column; columns with more are rejected.
MAX_CLASSES = Limit("spark.tallyframe.mostClasses", 1_000)

# Maximum size of an MLlib model's one-hot vocabulary, which is sent to every task.
VOCABULARY_BYTES = Limit("spark.tallyframe.vocabularyBytes", 32 * _MEBIBYTE)

# Minimum row count at which logistic regression uses Newton's method instead of L-BFGS.
NEWTON_ROWS = Limit("spark.tallyframe.newtonRows", 50_000)
