"""Detect and redact credentials: known formats by regex, and unknown ones by their characters-per-token ratio.

A BPE vocabulary is trained on natural text and code, which therefore average three or more characters per token.
Random strings match few learned subwords and split into tokens of one or two characters.
"""

import base64
import re
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from lendscope.llm.frames import arrow_row_udf, unused_column_prefix, clean_text
from lendscope.llm.vocabularies import read_vocabulary

# Kinds of findings, in tie-break order for findings with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known credential formats. An assignment match spans from its name to the end of its value.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")

# Candidates for the characters-per-token check. Every access key and hex string is contained in such a match.
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# Random but not secret: hex digests of common lengths, UUIDs, and digests prefixed with their algorithm.
DIGEST = re.compile(
    r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(md5|sha\d{1,3})-.*",
    re.IGNORECASE,
)
DIGEST_LABEL = re.compile(
    r"""\b(md5|sha-?\d{1,3}|checksum|digest|etag)["']? ?[:=] ?["']?\Z""", re.IGNORECASE
)
# One part of an identifier or path: an uppercase, lowercase or camel-case word, with only leading or trailing digits.
NAME_PIECE = re.compile(
    r"\d*+([A-Z]++|[a-z]*+([A-Z]{1,5}+[a-z]{2,}+)*+[A-Z]{0,4}+)\d*+"
)
# A part this long may be a key that happens to look like a word, so its characters per token are checked separately.
LONG_PIECE = re.compile(r"[A-Za-z0-9]{16,}")

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(
    documents: DataFrame,
    vocabulary: str | Path,
    *,
    max_chars_per_token: float = 2.0,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each finding, with offsets in code points.

    ``vocabulary`` is a tiktoken rank file. A candidate of 16 or more key characters is 'random' if it is neither a
    digest nor an identifier, is not covered by a finding of another kind, and is below ``max_chars_per_token``.
    A candidate that looks like a word or identifier is 'random' if an alphanumeric part of 16 or more characters
    is below that limit. Findings are ordered by start, then kind, and may overlap. Null and empty texts have none.
    Each row is scanned independently and in full, without a shuffle.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    return documents.withColumn(
        "secrets",
        arrow_row_udf(_Scanner(ranks, max_chars_per_token), SPANS_SCHEMA)(
            clean_text(text)
        ),
    )


def redact_secrets(
    documents: DataFrame,
    vocabulary: str | Path,
    *,
    mask: str = "[SECRET]",
    max_chars_per_token: float = 2.0,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``mask``, merging overlaps. Nulls are preserved.

    For assignments, only the value is redacted.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    scanner = _Scanner(ranks, max_chars_per_token, values_only=True)

    def redact(original: str) -> str | None:
        parts, offset = [], 0
        for _, start, end in scanner(original):
            if start >= offset:
                parts += [original[offset:start], mask]
            offset = max(offset, end)
        return "".join(parts) + original[offset:] if parts else None

    redacted_col = unused_column_prefix(documents)
    redacted_df = documents.withColumn(
        redacted_col, arrow_row_udf(redact, "string")(clean_text(text))
    )
    return redacted_df.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def filter_by_kind(secrets: str | Column, *kinds: str) -> Column:
    """Return the findings of the given kinds."""
    return F.filter(secrets, lambda span: span["kind"].isin(*kinds))


def format_spans(secrets: str | Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


class _Scanner:
    def __init__(
        self, ranks: Broadcast, max_chars_per_token: float, *, values_only: bool = False
    ):
        self.ranks = ranks
        self.max_chars_per_token = max_chars_per_token
        self.group = 2 if values_only else 0

    @cached_property
    def encoding(self):
        import tiktoken

        lines = map(bytes.split, self.ranks.value.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Candidates contain no whitespace, so the usual split pattern reduces to letters, digits and other characters.
        pattern = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+"
        return tiktoken.Encoding(
            "secret-scan", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        assignments = ASSIGNMENT.finditer(text) if ":" in text or "=" in text else ()
        spans = [
            ("assign", *match.span(self.group))
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_CHARS
        ]
        for candidate in KEY_LIKE.finditer(text):
            spans += [
                ("access", *match.span())
                for match in ACCESS_KEY.finditer(text, *candidate.span())
            ]
            spans += [
                ("hex", *match.span())
                for match in HEX_STRING.finditer(text, *candidate.span())
            ]
            if self._is_random(candidate):
                spans.append(("random", *candidate.span()))

        findings, max_end = [], 0
        for kind, start, end in sorted(
            spans, key=lambda span: (span[1], KINDS.index(span[0]))
        ):
            if kind != "random" or end > max_end:
                findings.append((kind, start, end))
            max_end = max(max_end, end)
        return findings

    def _is_random(self, match: re.Match) -> bool:
        if DIGEST.fullmatch(match[0]) or DIGEST_LABEL.search(
            match.string, max(match.start() - 16, 0), match.start()
        ):
            return False
        segments = [
            segment
            for segment in match[0].rstrip("=").split("/")
            if not DIGEST.fullmatch(segment)
        ]
        parts = [part for segment in segments for part in re.split("[-_+]", segment)]
        if not all(map(NAME_PIECE.fullmatch, parts)):
            return self._tokenizes_badly(match[0])
        return any(
            LONG_PIECE.match(part)
            and not part.isdigit()
            and self._tokenizes_badly(part)
            for part in parts
        )

    def _tokenizes_badly(self, text: str) -> bool:
        # BPE merging can take quadratic time within one pre-token, so tokenize long candidates in chunks.
        n_tokens = sum(
            len(self.encoding.encode_ordinary(text[i : i + 1024]))
            for i in range(0, len(text), 1024)
        )
        return len(text) < self.max_chars_per_token * n_tokens
