"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

Each file version is a blob, content-addressed by SHA-256. The ledger is a warehouse table that
records the rule versions applied to each blob and their findings. A run scans only new (blob, rule
version) pairs, so copies, renames and reverts are not rescanned, and changing a rule reruns only
that rule. The ledger stores match offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import union_all
from tablewright.llm.frames import (
    with_computed_columns,
    pack_passthrough_columns,
    join_with_prefilter,
    prefilter_by_keys,
)
from tablewright.operators.layout import compact_small_appends
from tablewright.operators.skew import lookup
from tablewright.schema import TableSpec
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.warehouse import Warehouse

_FINDINGS_SCHEMA = "found array<struct<start: int, end: int, rule: string>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded. Texts are
    prefiltered with RE2, so the pattern must behave the same in Python and RE2 and cannot use
    lookarounds.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule invalidates its cached findings."""
        definition = repr((self.pattern, self.group, self.min_length)).encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"


# Generic credential patterns, followed by the documented formats of common credentials.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("service_key", r"\b(?:sk|rk)[-_](?:live_|test_)?[A-Za-z0-9]{20,}"),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$*~-]{3,}@"),
)


class SecretLedger:
    """Scan results stored in the warehouse table ``name``, filtered to the given ``rules``."""

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[Rule] = DEFAULT_RULES,
        name: str = "blob_scans",
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give one rule or more, each of its own kind.")
        self._warehouse = warehouse
        self._rules = tuple(rules)
        self._name = name

    def scan(self, versions: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Update the ledger and add ``findings`` to every row of ``versions``.

        Each finding has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Findings
        are sorted by start, then by rule order. Only ``text`` is scanned, always in full, and null
        is treated as empty. Paths, revisions and other ``keep`` columns pass through, with nulls
        and duplicate rows preserved. An existing ``findings`` column is overwritten.
        """
        self.update(versions)
        hashed_df = versions.select(
            pack_passthrough_columns(versions, keep, ["findings"]),
            *_blob_and_path_columns(versions),
        )
        findings = materialize(self._findings_by_blob())
        candidates = hashed_df
        clean_df = hashed_df.limit(0)
        if keep is None or "text" in keep:
            candidates, clean_df = prefilter_by_keys(hashed_df, findings, ["blob"])
        result = union_all(
            [lookup(candidates, findings, "blob", "left", spread_by=["path"]), clean_df]
        )
        return result.select(
            "row.*", F.coalesce("findings", F.array()).alias("findings")
        )

    def update(self, versions: DataFrame) -> int:
        """Scan and record new (blob, rule version) pairs, and return how many were scanned."""
        hashed_df = versions.select(*_blob_and_path_columns(versions), "text")
        with scratch_scope(), self._warehouse.publish() as publication:
            publication.declare(
                TableSpec.like(self._name, StructType.fromDDL(_LEDGER_SCHEMA))
            )
            blobs = materialize(
                self._missing_rules(hashed_df, publication.read(self._name))
            )
            (num_pairs,) = blobs.agg(F.sum(F.size("rules"))).first()
            if num_pairs:
                texts = self._texts_to_scan(hashed_df, blobs)
                scan_batch = partial(_find_secrets, self._rules)
                scans = with_computed_columns(
                    texts,
                    scan_batch,
                    _FINDINGS_SCHEMA,
                    ["blob", "rules"],
                    ["text", "rules"],
                )
                publication.append(self._name, scans)
                compact_small_appends(publication)
        return num_pairs or 0

    def _missing_rules(self, hashed_df: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return each ``blob`` with one ``path``, its ``copies`` count and pending ``rules``."""
        applied_rules = ledger.groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen")
        )
        blobs = hashed_df.groupBy("blob").agg(
            F.min("path").alias("path"), F.count("*").alias("copies")
        )
        missing = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        return blobs.join(applied_rules, "blob", "left").select(
            *blobs.columns, missing.alias("rules")
        )

    def _texts_to_scan(self, hashed_df: DataFrame, blobs: DataFrame) -> DataFrame:
        """Return one row per blob with pending ``rules``.

        New blobs with no duplicates are scanned without a shuffle. All others are fetched from a
        single path, so the duplicates of a blob are never shuffled to the same task.
        """
        duplicate_or_scanned = blobs.filter(
            (F.col("copies") > 1) | (F.size("rules") < len(self._rules))
        )
        candidates, new_df = prefilter_by_keys(
            hashed_df, duplicate_or_scanned, ["blob"]
        )
        pending, _ = prefilter_by_keys(
            blobs.filter(F.size("rules") > 0), duplicate_or_scanned, ["blob"]
        )
        pending_texts = join_with_prefilter(
            candidates, materialize(pending.drop("copies")), ["blob", "path"]
        )
        deduplicated = pending_texts.dropDuplicates(["blob", "path"])
        return new_df.withColumn("rules", self._versions()).unionByName(deduplicated)

    def _findings_by_blob(self) -> DataFrame:
        matches = self._warehouse.read(self._name).select("blob", F.inline("found"))
        ranked = matches.withColumn(
            "rank", F.array_position(self._versions(), F.col("rule"))
        )
        sorted_matches = F.sort_array(F.collect_list(F.struct("start", "rank", "end")))
        kinds = F.lit([rule.kind for rule in self._rules])

        def to_finding(match: Column) -> Column:
            kind = F.element_at(kinds, match["rank"].cast("int")).alias("kind")
            return F.struct(
                kind, match["start"].alias("start"), match["end"].alias("end")
            )

        current_matches = ranked.filter("rank > 0").groupBy("blob")
        return current_matches.agg(
            F.transform(sorted_matches, to_finding).alias("findings")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])


def redact(scanned: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace the ``findings`` in ``text`` with ``marker``, merging overlapping findings.

    Drops ``findings`` because its offsets are no longer valid. Texts with none are unchanged.
    """

    def redact_batch(texts: pa.Array, findings: pa.Array) -> list:
        return [
            list(
                map(
                    partial(_redact_text, marker),
                    texts.to_pylist(),
                    findings.to_pylist(),
                )
            )
        ]

    keep = scanned.drop("findings").columns
    return with_computed_columns(
        scanned, redact_batch, "text string", keep, ["text", "findings"]
    )


def _blob_and_path_columns(versions: DataFrame) -> tuple[Column, Column]:
    """Return ``blob`` (the SHA-256 of ``text``) and ``path`` (a hash of all other columns)."""
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    path = F.xxhash64(F.to_json(pack_passthrough_columns(versions, None, ["text"])))
    return blob.alias("blob"), path.alias("path")


def _find_secrets(rules: Sequence[Rule], texts: pa.Array, wanted: pa.Array) -> list:
    rule_versions = wanted.to_pylist()
    findings: list[list[tuple]] = [[] for _ in rule_versions]
    for rule in rules:
        version, pattern = rule.version, re.compile(rule.pattern, re.ASCII)
        rows = pa.array(
            [row for row, pending in enumerate(rule_versions) if version in pending],
            pa.int64(),
        )
        candidate_rows = rows.filter(
            pc.match_substring_regex(texts.take(rows), rule.pattern)
        )
        for row in candidate_rows.to_pylist():
            findings[row] += [
                (*match.span(), version)
                for match in pattern.finditer(texts[row].as_py())
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length
            ]
    return [findings]


def _redact_text(
    marker: str, text: str | None, findings: list[dict] | None
) -> str | None:
    if not text or not findings:
        return text
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], marker]
        cursor = max(cursor, finding["end"])
    return "".join(parts) + text[cursor:]
