"""Form uploads: validate submissions, land accepted files, parse the order CSV files.

The form asks for exactly one ``.csv`` file per submission. Validation and parsing are
Spark expressions; landing writes bytes from the executors, the only Python on the data path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.functions.time import utc_date
from flowmetrics.sources.files import file_system, qualified

STATUSES = ("accepted", "missing_file", "multiple_files", "bad_extension")


def validate_uploads(
    submissions: DataFrame, files: DataFrame, extensions=(".csv",)
) -> DataFrame:
    """One status per submission: ``missing_file``, ``multiple_files``, ``bad_extension`` or ``accepted``.

    The first that holds wins. Extensions compare case-insensitively on the whole suffix, so
    ``ORDERS.CSV`` passes and ``orders.csv.zip`` does not. Empty files count as files; files of
    unknown submissions are ignored.
    """
    per = files.groupBy("submission_id").agg(
        F.countDistinct("file_name").alias("n"), F.min("file_name").alias("only_name")
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    lowered = F.lower(F.col("only_name"))
    ext_ok = F.lit(False)
    for ext in extensions:
        ext_ok = ext_ok | lowered.endswith(ext.lower())
    status = (
        F.when(n == 0, "missing_file")
        .when(n > 1, "multiple_files")
        .when(~ext_ok, "bad_extension")
        .otherwise("accepted")
    )
    return submissions.select("submission_id", "submittedAt").join(per, "submission_id", "left").select(
        "submission_id",
        n.alias("file_count"),
        status.alias("status"),
        F.when(n == 1, F.col("only_name")).alias("file_name"),
        "submittedAt",
    )


def upload_daily_summary(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC day of submission, submissions and their validation outcomes."""
    checked = validate_uploads(submissions, files)
    return (
        checked.groupBy(utc_date("submittedAt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
        )
        .orderBy("day")
    )


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Byte contents uploaded two or more times; empty files take no part.

    Files are grouped by SHA-256 and length, so only the digest travels through the shuffle.
    """
    hashed = files.where(F.octet_length("content") > 0).select(
        "submission_id",
        "modificationTime",
        F.sha2("content", 256).alias("sha256"),
        F.octet_length("content").cast("bigint").alias("length"),
    )
    return (
        hashed.groupBy("sha256", "length")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("submission_id").alias("submissions"),
            F.min_by("submission_id", F.struct("modificationTime", "submission_id")).alias("first_submission_id"),
        )
        .where(F.col("copies") >= 2)
    )


def target_paths(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted files with their target path under the landing root and whether it is safe.

    A path is rejected when a segment is ``..`` or the name or submission starts at the root.
    """
    accepted = validate_uploads(submissions, files).where(F.col("status") == "accepted").select("submission_id", "file_name")
    path = F.concat(F.lit("csv/"), F.col("submission_id"), F.lit("/"), F.col("file_name"))
    escapes = (
        F.array_contains(F.split(path, "/"), "..")
        | F.col("file_name").startswith("/")
        | F.col("submission_id").startswith("/")
        | F.array_contains(F.split(F.col("submission_id"), "/"), "..")
    )
    return accepted.join(files.select("submission_id", "file_name", "content"), ["submission_id", "file_name"], "inner").select(
        "submission_id",
        "file_name",
        path.alias("target_path"),
        (~escapes).alias("landed"),
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2("content", 256).alias("sha256"),
        "content",
    )


def file_writer(root: str):
    """A ``mapInPandas`` function writing each landed row's bytes to ``root/target_path``.

    ``root`` is fully qualified. Writes go to a unique temporary name beside the target and are
    renamed into place, so a retried task never leaves a partial file. An existing target is left
    unchanged; where it holds other bytes, the row comes back with ``landed`` false.
    """

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = file_system(root)
        for pdf in batches:
            landed = []
            for row in pdf.itertuples(index=False):
                landed.append(bool(row.landed))
                if not row.landed:
                    continue
                dest = f"{base}/{row.target_path}"
                if filesystem.get_file_info(dest).type != pafs.FileType.NotFound:
                    with filesystem.open_input_stream(dest, compression=None) as there:
                        landed[-1] = hashlib.sha256(there.read()).hexdigest() == row.sha256
                    continue
                filesystem.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                tmp = f"{dest}.part-{uuid.uuid4().hex}"
                data = bytes(row.content)
                if hashlib.sha256(data).hexdigest() != row.sha256:
                    raise ValueError(f"content of {row.target_path} changed in transit")
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, dest)
            yield pdf.assign(landed=landed)[["submission_id", "target_path", "landed", "length", "sha256"]]

    return write


def file_reader(root: str):
    """A ``mapInPandas`` function adding ``content``, the bytes at ``root/target_path``, file by file."""

    def read(batches):
        filesystem, base = file_system(root)
        for pdf in batches:
            for i in range(len(pdf)):
                row = pdf.iloc[i : i + 1]
                with filesystem.open_input_stream(f"{base}/{row.target_path.iloc[0]}", compression=None) as there:
                    yield row.assign(content=[there.read()])

    return read


def land_uploaded_files(submissions: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Write each accepted upload's bytes unchanged under ``root``; return the manifest.

    ``root`` must be reachable from every executor (a shared or object-store path); without a
    scheme it lies on Spark's default file system. Unsafe paths are not written and appear with
    ``landed`` false, as do files whose place is taken by other bytes. Re-running leaves landed files as
    they are. The write happens when the returned DataFrame is computed: persist or save it once.
    """
    rows = target_paths(submissions, files).drop("file_name")
    schema = "submission_id string, target_path string, landed boolean, length bigint, sha256 string"
    return rows.mapInPandas(file_writer(qualified(rows.sparkSession, root)), schema)


_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+)?'
_FIVE_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{4}}$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_LINE_FIELDS = "order_id string, customer_ref string, order_date string, amount string, currency string"


def parse_order_lines(files: DataFrame) -> DataFrame:
    """Order rows of CSV file contents (``submission_id, file_name, content``), one per non-empty line.

    UTF-8 text (other bytes become replacement characters), an optional byte-order mark, LF or CRLF line ends, a header line, fields
    optionally double-quoted with commas inside. A line with other than five fields or a quote left
    open, or a field not of its type, yields NULL fields and its raw text in ``corrupt_record``.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    lines = files.select("submission_id", "file_name", F.posexplode(F.split(text, "\r?\n")).alias("pos", "line"))
    body = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    parsed = F.from_csv(F.col("line"), _LINE_FIELDS, {"escape": '"', "mode": "PERMISSIVE"})
    staged = body.select("submission_id", "file_name", "line", parsed.alias("f"))
    order_id = F.col("f.order_id").try_cast("bigint")
    order_date = F.when(
        F.col("f.order_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("f.order_date"), "yyyy-MM-dd")
    )
    amount = F.when(F.col("f.amount").rlike(_NUMBER), F.col("f.amount").try_cast("double"))
    bad = (
        ~F.col("line").rlike(_FIVE_FIELDS)
        | (F.col("f.order_id").isNotNull() & order_id.isNull())
        | (F.col("f.order_date").isNotNull() & order_date.isNull())
        | (F.col("f.amount").isNotNull() & amount.isNull())
    )

    def keep(c):
        return F.when(~bad, c)

    return staged.select(
        "submission_id",
        "file_name",
        keep(order_id).alias("order_id"),
        keep(F.col("f.customer_ref")).alias("customer_ref"),
        keep(order_date).alias("order_date"),
        keep(amount).alias("amount"),
        keep(F.col("f.currency")).alias("currency"),
        F.when(bad, F.col("line")).alias("corrupt_record"),
    )


def load_uploaded_orders(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Parse the landed order files under ``root`` into typed rows, keeping malformed lines.

    The manifest names the files, so none is missed for its name and no folder is listed.
    """
    names = manifest.where(F.col("landed")).select(
        "submission_id",
        "target_path",
        F.expr("substring(target_path, length(submission_id) + 6)").alias("file_name"),
    )
    # a manifest is small next to its files, so it is dealt out by an explicit count
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = names.repartition(parts, "target_path").mapInPandas(
        file_reader(qualified(spark, root)), "submission_id string, target_path string, file_name string, content binary"
    )
    return parse_order_lines(files)


def uploaded_orders_daily_totals(orders: DataFrame) -> DataFrame:
    """Daily order count and amount per cleaned currency code; repeated rows count once.

    Only complete, well-formed rows take part. Amounts are summed as decimals so that the
    half-up rounding to cents is exact.
    """
    clean = orders.where(
        F.col("corrupt_record").isNull()
        & F.col("order_id").isNotNull()
        & F.col("customer_ref").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("currency").isNotNull()
    ).select(
        "order_id",
        "customer_ref",
        "order_date",
        "amount",
        F.upper(F.regexp_replace("currency", r"(?U)^\s+|\s+$", "")).alias("currency"),
    ).distinct()
    return (
        clean.groupBy("order_date", "currency")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("amount").cast("decimal(38,10)")).alias("_sum"),
        )
        .select(
            "order_date",
            "currency",
            "orders",
            "lines",
            F.round(F.col("_sum"), 2).cast("double").alias("total_amount"),
        )
        .orderBy("order_date", "currency")
    )


__all__ = [
    "validate_uploads",
    "upload_daily_summary",
    "duplicate_uploads",
    "target_paths",
    "land_uploaded_files",
    "parse_order_lines",
    "load_uploaded_orders",
    "uploaded_orders_daily_totals",
]
