"""Incrementally scan all document versions for secrets, deduplicating by content hash.

Each text is a blob identified by its SHA-256. A ledger records the rule versions each blob has been
scanned with and their findings. A run scans only the (blob, rule version) pairs missing from the
ledger: new content with all rules, and existing content with new or changed rules. Findings are
then joined back to every path containing the blob. The ledger stores offsets, never secret values.

The implementation uses only built-in Spark expressions.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankseat.llm.corpus import unique_column_name, text_or_empty
from rankseat.plans.scratch import materialize
from rankseat.sources.store import Store


class Rule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. The secret is capture group ``group``, which must
    end where the match ends; use a lookahead for trailing context. Secrets shorter than
    ``min_length`` are ignored. The span covers the secret, or the full match if ``whole_match``
    is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule that changes whenever any field changes."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The additional rules match the published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])", 1, 32
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)
# Redaction masks only the value of an assignment, whereas report spans include its keyword.
REPORT_RULES = tuple(rule._replace(whole_match=rule.kind == "assign") for rule in RULES)

_TABLE_SCHEMAS = {
    "scanned": "blob_id string, rule_versions array<string>",
    "findings": "blob_id string, rule_version string, start bigint, end bigint",
}
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def blob_id() -> Column:
    """Return the SHA-256 content hash of the ``text`` column."""
    return F.sha2(text_or_empty(), 256)


class ScanLedger:
    """Track scanned blobs and their findings in a ``Store``, which is new and empty by default."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        self.store = Store(spark, folder)
        self.rules = rules
        self.store.set_up(_TABLE_SCHEMAS)

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Incrementally scan the texts in ``versions_df`` and update the ledger atomically.

        Returns each ``blob_id`` scanned in this run with the ``rule_versions`` applied to it.
        """
        blobs_df = versions_df.select(
            blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        with self.store.transaction() as txn:
            pending_df = txn.append(
                "scanned", self._unseen(blobs_df, txn.read("scanned"))
            )
            # If few blobs are pending, Spark applies the semi join before shuffling any text.
            deduped_df = blobs_df.groupBy("blob_id").agg(F.first("text").alias("text"))
            unscanned_df = deduped_df.join(pending_df, "blob_id", "left_semi").join(
                pending_df, "blob_id"
            )
            txn.append("findings", self._findings(unscanned_df))
        return pending_df

    def spans(self) -> DataFrame:
        """Return the ``spans`` of each ``blob_id`` that has findings under the current rules.

        A span has ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.
        Spans are sorted by start, then by rule order.
        """
        rule_pos = F.array_position(self._versions(), F.col("rule_version")).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), rule_pos)
        span = F.struct(kind.alias("kind"), "start", "end").alias("span")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", rule_pos, span)))
        current_df = self.store.read("findings").filter(rule_pos > 0)
        return materialize(
            current_df.groupBy("blob_id").agg(sorted_spans["span"].alias("spans"))
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _unseen(self, blobs_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
        scanned_versions = F.flatten(F.collect_list("rule_versions"))
        return (
            blobs_df.select("blob_id")
            .distinct()
            .join(scanned_df, "blob_id", "left")
            .groupBy("blob_id")
            .agg(
                F.array_except(self._versions(), scanned_versions).alias(
                    "rule_versions"
                )
            )
            .filter(F.size("rule_versions") > 0)
        )

    def _findings(self, blobs_df: DataFrame) -> DataFrame:
        """Compute match offsets as a running sum of lengths, since Spark does not report them."""
        matches_df = blobs_df.select(
            "blob_id", F.inline(F.concat(*map(_extract_matches, self.rules)))
        )
        window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
        return (
            matches_df.withColumn("end", F.sum("advance").over(window))
            .filter("counts")
            .withColumn("start", F.col("end") - F.col("length"))
            .select("blob_id", "rule_version", "start", "end")
        )


def find_secrets(
    versions_df: DataFrame, ledger: ScanLedger, path_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``path_cols``, ``blob_id`` and secret ``spans`` of every row in ``versions_df``.

    ``path_cols`` can be any columns that locate a text, such as repository, commit and file name.
    There is one output row per input row, including duplicates and null paths. Clean, empty and
    null texts have an empty span list, and long texts are not truncated. Spans of different kinds
    may overlap.
    """
    ledger.scan(versions_df)
    paths_df = versions_df.select(*path_cols, blob_id().alias("blob_id"))
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return paths_df.join(ledger.spans(), "blob_id", "left").select(
        *path_cols, "blob_id", spans
    )


def redact_secrets(
    docs_df: DataFrame, ledger: ScanLedger, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent spans are merged into one mask. Texts without secrets, including nulls,
    are unchanged.
    """
    ledger.scan(docs_df)
    blob_col = unique_column_name(docs_df, "blob_id")
    spans_col = unique_column_name(docs_df, "spans")
    spans_df = materialize(_merge_overlaps(ledger.spans())).toDF(blob_col, spans_col)
    text = F.col("text")
    clean_starts = F.array_prepend(F.col(spans_col)["end"], 0)
    clean_ends = F.array_append(F.col(spans_col)["start"], F.length(text))
    clean_parts = F.zip_with(
        clean_starts, clean_ends, lambda start, end: text.substr(start + 1, end - start)
    )
    redacted = F.when(F.col(spans_col).isNull(), text).otherwise(
        F.array_join(clean_parts, mask)
    )
    joined_df = docs_df.join(spans_df, blob_id() == F.col(blob_col), "left")
    return joined_df.withColumn("text", redacted).drop(blob_col, spans_col)


def _extract_matches(rule: Rule) -> Column:
    """Extract matches if the rule is pending, each with its end relative to the previous end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(should_extract, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )


def _merge_overlaps(spans_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("blob_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.select("blob_id", F.inline("spans"))
        .withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("apart").over(window))
        .groupBy("blob_id", "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
