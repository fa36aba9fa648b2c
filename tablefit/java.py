"""Expose this package's Java UDFs as column functions.

The UDFs use APIs available only in the executor JVMs: JDK image decoders and Hadoop file systems.
Each is compiled on first use with Spark's bundled Janino compiler, so there is no build step.
"""

import threading
import uuid
import zipfile
from importlib import resources
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_REGISTRATION_LOCK = threading.Lock()


def call_java(
    spark: SparkSession, name: str, return_type: str, *args: Column | str
) -> Column:
    """Call the UDF defined in `sources/<name>.java`, registering it on first use."""
    udf_name = f"tablefit_{name}"
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(udf_name):
            spark.sql(f'ADD JAR "{_compile_jar(spark, name)}"')
            # `registerJavaFunction` requires generic signatures, which Janino does not emit.
            java_session = spark._jsparkSession
            udf_class = (
                java_session.sharedState()
                .jarClassLoader()
                .loadClass(f"tablefit.{name}")
            )
            java_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            java_session.udf().register(udf_name, udf_class.newInstance(), java_type)
    return F.call_udf(udf_name, *args)


def _compile_jar(spark: SparkSession, name: str) -> Path:
    """Compile `<name>.java` into a JAR in the directory that Spark serves to executors."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files("tablefit.sources").joinpath(f"{name}.java").read_text()
    )
    jar_path = Path(SparkFiles.getRootDirectory(), f"{name}-{uuid.uuid4().hex}.jar")
    with zipfile.ZipFile(jar_path, "x") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    return jar_path
