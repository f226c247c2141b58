"""Read labelled images laid out as ``<dataset>/<train or test>/<class>/<name>``.

Images are decoded and resized by the JVM's built-in image readers, as in Spark's ``image`` source.
That source only reads files, so the readers are wrapped in a UDF instead. The UDF supports both
tables and directories, and full-resolution pixels never leave the task.
"""

import io
import zipfile
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_udf,
    col,
    get,
    isnull,
    lit,
    startswith,
    when,
)

from spindlewatch.functions.columns import evaluate_once
from spindlewatch.functions.paths import is_image
from spindlewatch.schemas import TEST, TRAIN
from spindlewatch.sources.files import FileSet

INPUT_SIDE = 128
OK = "ok"
UNREADABLE = "unreadable"
MISPLACED = "misplaced"

DECODER_FUNCTION = "spindlewatch_decode_picture"
DECODED_FIELDS = "width int, height int, pixels binary"


def read_pictures(
    files: FileSet, side: int = INPUT_SIDE, split_depth: int = 1
) -> DataFrame:
    """Decode images into ``path``, ``split``, ``class_name``, ``status``, ``is_png`` and image data.

    ``split_depth`` is the number of directory levels above train and test: 0 if ``files`` is rooted
    at a single dataset. ``pixels`` holds the RGB bytes resized to ``side`` by ``side``, ignoring
    aspect ratio. The format is detected from the content, not the file extension. ``width``,
    ``height`` and ``pixels`` are null unless the status is ok.
    """
    images_df = files.where(is_image("path")).contents()
    _register_decoder(images_df.sparkSession)
    path_parts = F.split("path", "/")
    split = get(path_parts, split_depth)
    class_name = get(path_parts, split_depth + 1)
    is_valid_path = (array_size(path_parts) == split_depth + 3) & split.isin(
        TRAIN, TEST
    )
    decoded = call_udf(DECODER_FUNCTION, when(is_valid_path, col("content")), lit(side))
    status = (
        when(isnull("split"), MISPLACED).when(isnull("image"), UNREADABLE).otherwise(OK)
    )
    return images_df.select(
        "path",
        when(is_valid_path, split).alias("split"),
        when(is_valid_path, class_name).alias("class_name"),
        startswith("content", lit(b"\x89PNG")).alias("is_png"),
        evaluate_once(decoded).alias("image"),
    ).select("path", "split", "class_name", status.alias("status"), "is_png", "image.*")


def scan_pictures(files: FileSet) -> DataFrame:
    """Return the image metadata from ``read_pictures``, without ``is_png`` and ``pixels``."""
    return read_pictures(files, side=0).drop("is_png", "pixels")


@cache
def _register_decoder(spark: SparkSession) -> None:
    """Compile and register the decoder UDF, using Spark's bundled Janino to avoid a build step."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("DecodePicture.java").read_text()
    )
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(name.replace(".", "/") + ".class"), bytes(bytecode)
            )
    spark._jsparkSession.addArtifact(jar.getvalue(), "spindlewatch-pictures.jar")
    spark._jsparkSession.udf().register(
        DECODER_FUNCTION,
        compiler.getClassLoader().loadClass("spindlewatch.DecodePicture").newInstance(),
        spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(DECODED_FIELDS),
    )
