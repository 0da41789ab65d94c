"""Safety checks on uploaded files: names, extensions, sizes, signatures, content.

Works on the upload manifest (one row per uploaded file with the first bytes
of its content); every check is a column expression, so the audit is a
single map-only pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_UPLOAD_BYTES = 50 * 1024 * 1024
MAX_NAME_CHARS = 255
ALLOWED_EXTENSIONS = (".xlsx", ".xls")

# Unsafe file names: parent references, reserved characters, control
# characters, names made only of dots, and reserved device names.
UNSAFE_NAME_PATTERN = r'(?i)(\.\.|[<>:"|?*]|[\x00-\x1f]|^\.+$|^(con|prn|aux|nul|com[0-9]|lpt[0-9])(\.|$))'

# Leading bytes (hex) of each accepted spreadsheet format.
SIGNATURES = {
    ".xlsx": ("504B0304", "504B0506", "504B0708"),
    ".xls": ("D0CF11E0A1B11AE1",),
}

# Executable or script markers that must not appear in an uploaded spreadsheet.
CONTENT_MARKERS = ("<?php", "<%", "<script", "javascript:", "vbscript:", "data:text/html", "eval(", "exec(",
                   "system(", "powershell", "cmd.exe", "/bin/sh", "/bin/bash")

# Markers that make a comma-separated text upload unsafe.
TEXT_MARKERS = ("<?php", "<%", "<script", "javascript:", "eval(", "exec(")
TABLE_DELIMITERS = (",", ";", "\t")


def extension(name: str | Column = "original_name") -> Column:
    """Lower-cased extension from the last '.', with the dot; '' when none."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    return F.when(F.instr(n, ".") > 0, F.regexp_extract(n, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))


def _contains_any(text: Column, markers) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.contains(text, F.lit(m))
    return cond


def _signature_ok(ext: Column, head_hex: Column) -> Column:
    cond = F.lit(False)
    for e, sigs in SIGNATURES.items():
        for sig in sigs:
            cond = cond | ((ext == e) & head_hex.startswith(sig))
    return cond


def rejection() -> Column:
    """The first check that a file fails (name, extension, size, signature, content), or null."""
    name = F.col("original_name")
    ext = extension("original_name")
    head_hex = F.upper(F.hex(F.col("head")))
    head_text = F.lower(F.decode(F.col("head"), "ISO-8859-1"))
    return (
        F.when(name.rlike(UNSAFE_NAME_PATTERN) | (F.length(name) > MAX_NAME_CHARS), F.lit("name"))
        .when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("extension"))
        .when(~((F.col("size_bytes") > 0) & (F.col("size_bytes") <= MAX_UPLOAD_BYTES)), F.lit("size"))
        .when(~_signature_ok(ext, head_hex), F.lit("signature"))
        .when(_contains_any(head_text, CONTENT_MARKERS), F.lit("content"))
    )


def manifest_audit(files: DataFrame) -> DataFrame:
    """Per file: valid and the first failed check."""
    return files.select("file_id", "job_id", rejection().alias("reason")).select(
        "file_id", "job_id", F.col("reason").isNull().alias("valid"), "reason")


def intake(files: DataFrame, jobs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Admission of uploads: the audit's verdict, a content hash, and name and folder to store a file under.

    Stored names begin with the file's id in hexadecimal (12 digits, for ids
    below 2^48), so they never meet and stay the same when a run is repeated.
    Rejected files get neither name nor folder; files without a job no folder.
    """
    name = F.col("original_name")
    stem = F.regexp_replace(F.regexp_extract(name, r"(?s)^(.*)\.", 1), "[^A-Za-z0-9_-]", "_")
    number = F.lpad(F.lower(F.hex("file_id")), 12, "0")
    stored = F.concat(number, F.lit("_"), F.substring(stem, 1, 50), extension())
    checked = files.select("file_id", "job_id", rejection().alias("reason"), F.sha2("head", 256).alias("sha256"), stored.alias("stored"))
    slugs = jobs.join(tenants, "tenant_id").select("job_id", "slug")
    folder = F.concat(F.lit("tenants/"), F.coalesce("slug", F.lit("default")), F.lit("/jobs/"), F.col("job_id").cast("string"),
                      F.lit("/inputs/"))
    valid = F.col("reason").isNull()
    return checked.join(slugs, "job_id", "left").select(
        "file_id", "job_id", valid.alias("valid"), "reason", "sha256", F.when(valid, F.col("stored")).alias("safe_name"),
        F.when(valid, folder).alias("folder"))


def text_sample(head: str | Column = "head") -> Column:
    """Head bytes as text: UTF-8 when valid, else Latin-1."""
    h = F.col(head) if isinstance(head, str) else head
    as_utf8 = h.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(h, "ISO-8859-1"))


def text_file_sanity(files: DataFrame) -> DataFrame:
    """For .csv uploads: does the sample look like a table and carry no script markers."""
    csv = files.filter(F.lower(F.col("original_name")).endswith(".csv"))
    sample = text_sample("head")
    reason = (
        F.when(~_contains_any(sample, TABLE_DELIMITERS), F.lit("not_table"))
        .when(_contains_any(F.lower(sample), TEXT_MARKERS), F.lit("unsafe"))
    )
    return csv.select("file_id", reason.alias("reason")).select(
        "file_id", F.col("reason").isNull().alias("ok"), "reason")
