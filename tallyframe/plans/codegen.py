"""Code generation settings that keep wide projections fast in sessions not tuned for them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyframe.session import SETTINGS

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of generated methods so that the JVM can JIT-compile them.

    A limit that is explicitly configured on the session is not overridden.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)
