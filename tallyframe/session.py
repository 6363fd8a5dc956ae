"""SparkSession setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Random forests shuffle a small object per node and task, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # The JVM does not JIT-compile larger methods; above this limit Spark splits the codegen stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(app_name: str = "tallyframe") -> SparkSession:
    """Return the active session, or create one using the master and resources from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
