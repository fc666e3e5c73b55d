"""Landing delivered flight CSV files as typed rows, with a quarantine.

Input is the raw delivery: one row per text line, ``(file_name, line_no,
line)``.  A file is the lines sharing ``file_name`` in ``line_no`` order.

Rules
    * Every line loses one trailing carriage return.
    * Line 1 is the header: comma-separated column names.  A header that
      lacks any of the 22 delivered flight columns, or names a column twice,
      rejects the whole file (reason ``header``).  Other names are ignored.
      A file without a line 1 has no header and is rejected the same way.
    * Later lines are records; empty lines are skipped.  Fields split on
      commas, and a field that starts and ends with a double quote loses both.
    * A record is rejected with reason ``fields`` when its field count
      differs from its header's, else with ``number`` when an integer column
      holds anything but an optional minus and ASCII digits within 32 bits.
    * Fields bind by header name, never position; an empty field is NULL;
      text keeps case and spaces.

Plan
    The header of each file is parsed once into the 1-based position of each
    delivered column.  Records are joined to their file's header on
    ``file_name``: a broadcast join when the number of files is within
    ``broadcast_max_files`` (checked by a count), else a shuffle join that
    adaptive execution may split when one file is very large.  Every other
    step is a built-in column or array expression run in the JVM, with no
    Python per line; per-field work (unquoting, the integer check) is a single
    array function over all fields, which keeps the stage's generated code
    small enough to be JIT-compiled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import DELIVERED_COLUMNS, TEXT_COLUMNS, delivered_type

INT_COLUMNS = [c for c in DELIVERED_COLUMNS if c not in TEXT_COLUMNS]

# Record outcomes.
ACCEPTED = "accepted"
HEADER = "header"
FIELDS = "fields"
NUMBER = "number"
# Lines that are not records.
HEADER_LINE = "header_line"
EMPTY_LINE = "empty"

DEFAULT_BROADCAST_MAX_FILES = 200_000


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _split(text: Column) -> Column:
    return F.split(text, ",", -1)


def _unquote(v: Column) -> Column:
    quoted = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"')
    return F.when(quoted, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v)


def spread(lines: DataFrame) -> DataFrame:
    """Hash-spread the lines over the cluster when the scan yields fewer partitions than cores.

    Parsing is CPU work per line; an input read as one or two splits would
    otherwise parse in one or two tasks.  Large inputs already arrive in many
    splits and are left alone, so no shuffle is added at scale.  The spread
    hashes (file_name, line_no), so a retried task sees the same rows.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target, "file_name", "line_no")


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per header line: file_name, header_ok, n_fields and one ``pos_<col>`` per column.

    ``pos_<col>`` is the column's 1-based position in the header, NULL when absent.
    """
    names = _split(_strip_cr(F.col("line")))
    h = lines.where(F.col("line_no") == 1).select("file_name", names.alias("names"))
    required = F.array(*[F.lit(c) for c in DELIVERED_COLUMNS])
    ok = ((F.size(F.array_distinct("names")) == F.size("names"))
          & (F.size(F.array_intersect("names", required)) == len(DELIVERED_COLUMNS)))
    return h.select(
        "file_name",
        ok.alias("header_ok"),
        F.size("names").alias("n_fields"),
        *[F.nullif(F.array_position("names", c), F.lit(0)).cast("int").alias(f"pos_{c}")
          for c in DELIVERED_COLUMNS])


@dataclass
class Landing:
    """Parsed lines of a delivery and the tables derived from them."""

    parsed: DataFrame

    def stored(self, path: str) -> "Landing":
        """The same landing with the parse written once to ``path``, in one folder per outcome.

        Accepted rows, the quarantine and the audit then read only their
        folders and columns instead of parsing the raw lines again for each.
        """
        self.parsed.write.mode("errorifexists").partitionBy("outcome").parquet(path)
        return Landing(self.parsed.sparkSession.read.schema(self.parsed.schema).parquet(path))

    def accepted(self) -> DataFrame:
        """One typed row per accepted record: file_name, line_no and the 22 columns."""
        return self.parsed.where(F.col("outcome") == ACCEPTED).select(
            "file_name", "line_no", *DELIVERED_COLUMNS)

    def audit(self) -> DataFrame:
        """One row per delivered file: lines, header verdict, records, accepted, rejected."""
        outcome = F.col("outcome")
        return self.parsed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.max("header_ok"), F.lit(False)).alias("header_ok"),
            F.count_if(~outcome.isin(HEADER_LINE, EMPTY_LINE)).alias("records"),
            F.count_if(outcome == ACCEPTED).alias("accepted"),
            F.count_if(outcome.isin(HEADER, FIELDS, NUMBER)).alias("rejected"))

    def rejects(self) -> DataFrame:
        """The quarantine: one row per bad-header file (line_no NULL) and per rejected record."""
        bad_records = self.parsed.where(F.col("outcome").isin(FIELDS, NUMBER)).select(
            "file_name", "line_no", F.col("outcome").alias("reason"))
        bad_files = (self.parsed.groupBy("file_name")
                     .agg(F.coalesce(F.max("header_ok"), F.lit(False)).alias("ok"))
                     .where(~F.col("ok"))
                     .select("file_name", F.lit(None).cast("int").alias("line_no"),
                             F.lit(HEADER).alias("reason")))
        return bad_records.unionByName(bad_files)


def parse_deliveries(lines: DataFrame,
                     broadcast_max_files: int = DEFAULT_BROADCAST_MAX_FILES) -> Landing:
    """Parse raw delivered lines into outcomes and typed columns.

    Every input line yields one row of ``parsed``: file_name, line_no,
    header_ok, outcome (accepted, header, fields, number, or header_line /
    empty for lines that are not records) and the 22 delivered columns,
    typed.  The typed values are meaningful only for accepted records.
    """
    headers = parse_headers(lines)
    n_files = headers.select("file_name").limit(broadcast_max_files + 1).count()
    if n_files <= broadcast_max_files:
        headers = F.broadcast(headers)

    body = spread(lines).select("file_name", "line_no", _strip_cr(F.col("line")).alias("text"))
    j = body.join(headers, "file_name", "left")

    # Each step is its own projection so no expression is evaluated twice, and the
    # per-field work (unquoting, the integer check) is one array function each, which
    # keeps the generated code of the stage small enough for the JIT compiler.
    split_rows = j.select("file_name", "line_no", "text", "header_ok", "n_fields",
                          *[f"pos_{c}" for c in DELIVERED_COLUMNS],
                          F.transform(_split(F.col("text")), _unquote).alias("fields"))
    unquoted = split_rows.select(
        "file_name", "line_no", "text", "header_ok", "n_fields",
        F.size("fields").alias("n_found"),
        *[F.try_element_at("fields", F.col(f"pos_{c}")).alias(f"_raw_{c}")
          for c in DELIVERED_COLUMNS])

    def bad_int(v: Column) -> Column:
        return (v != "") & (~v.rlike(r"^-?[0-9]+\z") | v.try_cast("int").isNull())

    bad_number = F.coalesce(
        F.exists(F.array(*[F.col(f"_raw_{c}") for c in INT_COLUMNS]), bad_int), F.lit(False))

    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    outcome = (F.when(F.col("line_no") == 1, F.lit(HEADER_LINE))
               .when(F.col("text") == "", F.lit(EMPTY_LINE))
               .when(~header_ok, F.lit(HEADER))
               .when(F.col("n_found") != F.col("n_fields"), F.lit(FIELDS))
               .when(bad_number, F.lit(NUMBER))
               .otherwise(F.lit(ACCEPTED)))
    staged = unquoted.select("file_name", "line_no", header_ok.alias("header_ok"),
                             outcome.alias("outcome"),
                             *[f"_raw_{c}" for c in DELIVERED_COLUMNS])

    typed = []
    for c in DELIVERED_COLUMNS:
        v = F.col(f"_raw_{c}")
        value = v if c in TEXT_COLUMNS else v.try_cast("int")
        typed.append(F.when(v != "", value).cast(delivered_type(c)).alias(c))
    parsed = staged.select("file_name", "line_no", "header_ok", "outcome", *typed)
    return Landing(parsed)
