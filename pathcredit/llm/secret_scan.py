"""Scan documents for credentials using the trigram index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pathcredit.llm.trigrams import RegexRule, index_documents, search

# Secret assignments, access key ids and long hexadecimal strings. The hex rule has no required
# trigram to prefilter on, so it runs on all documents.
BASE_RULES = (
    RegexRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    RegexRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    RegexRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    RegexRule("private_key", r"-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY(?: BLOCK)?-----"),
    RegexRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    RegexRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    RegexRule("google", r"\bAIza[\w-]{35}"),
    RegexRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    RegexRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    RegexRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    RegexRule("url_password", r"://[^\s/:@]+:[^\s/:@]{4,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[RegexRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return the ``spans`` matched by ``rules`` for each row of ``docs`` (``doc_id``, ``text``).

    Spans from different rules may overlap; ties on start offset are broken by rule order. Null or
    empty texts have no spans, and long texts are scanned in full. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    return search(index_documents(docs), rules)
