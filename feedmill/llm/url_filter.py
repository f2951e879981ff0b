"""Allow or block URLs using glob rules, which an automaton evaluates together in a single pass over each URL."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import ascii_lower
from feedmill.llm.globs import GlobAutomaton, escape
from feedmill.llm.sharing import share
from feedmill.llm.texts import text_function

Verdict = Literal["allow", "block"]

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
_PORT = re.compile(r":[0-9]*\Z")
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_MATCH_FIELDS = ("rule", "verdict", "glob")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose :func:`canonical_form` fully matches a glob.

    With ``as_written``, the glob is matched against the lowercased host and raw path, with no other normalization.
    """

    verdict: Verdict
    glob: str
    name: str | None = None
    as_written: bool = False


def build_site_rules(
    sites: Iterable[tuple[Verdict, str, str]], as_written: bool = False
) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix) tuples, each covering the host and its subdomains.

    Rules are named after their host and path and sorted longest first. Block rules win ties.
    """
    named_sites = [
        (_ascii_lower(host) + (path or "/"), verdict, not path)
        for verdict, host, path in sites
    ]
    rules = []
    for name, verdict, matches_any_path in sorted(
        named_sites, key=lambda site: (-len(site[0]), site[1] != "block")
    ):
        globs = [
            f"{escape(name)}**",
            *([escape(name[:-1])] if matches_any_path else []),
        ]
        rules += [
            UrlRule(verdict, subdomain + glob, name, as_written)
            for glob in globs
            for subdomain in ("", "*.")
        ]
    return rules


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def canonical_form(address: str) -> str:
    """Normalize a host and path so that equivalent URLs cannot bypass a rule.

    The host is ASCII-lowercased and stripped of user info, port and trailing dots. Percent-escapes of letters, digits
    and ``-._~`` are decoded, and all others are uppercased. Empty, ``.`` and ``..`` path segments are resolved.
    """
    host, slash, path = _ESCAPE.sub(_normalize_percent_escape, address).partition("/")
    host = _PORT.sub("", host.rpartition("@")[2]).rstrip(".")
    raw_segments, segments = path.split("/"), []
    for segment in raw_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if raw_segments[-1] in ("", ".", ".."):
        segments.append("")
    return _ascii_lower(host) + slash + "/".join(segments)


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    url: str = "url",
) -> DataFrame:
    """Add ``host`` and ``path`` columns, plus the ``rule`` name, ``verdict`` and ``glob`` of the first matching rule.

    If no rule matches, the verdict is ``default`` and rule and glob are null. A URL that is null, empty or missing
    ``://`` has an empty host and path. URLs are matched in linear time without truncation, and duplicate rows get the
    same result. Existing columns with the same names are overwritten, and empty input produces empty output.
    """
    match = _match_rules(df, rules, default, url)
    url_parts = {"host": extract_host(F.col(url)), "path": extract_path(F.col(url))}
    return df.withColumns(url_parts | {name: match[name] for name in _MATCH_FIELDS})


def filter_allowed_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    url: str = "url",
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, preserving the input schema."""
    return df.filter(_match_rules(df, rules, default, url)["verdict"] == "allow")


class _RuleSet:
    """Compiled URL rules, with one automaton for raw addresses and one for canonical forms."""

    def __init__(self, rules: Sequence[UrlRule], default: Verdict):
        if not {default, *(rule.verdict for rule in rules)} <= {"allow", "block"}:
            raise ValueError("a verdict is 'allow' or 'block'")
        outcomes = [
            *((rule.name, rule.verdict, rule.glob) for rule in rules),
            (None, default, None),
        ]
        self._outcomes = pa.array(
            outcomes, pa.struct([(name, pa.string()) for name in _MATCH_FIELDS])
        )
        self._automata = {}
        for as_written in {rule.as_written for rule in rules}:
            rule_indices = [
                index
                for index, rule in enumerate(rules)
                if rule.as_written == as_written
            ]
            automaton = GlobAutomaton([rules[index].glob for index in rule_indices])
            # The automaton returns -1 for no match, which selects the trailing default entry.
            self._automata[as_written] = automaton, np.array(
                [*rule_indices, len(rules)]
            )

    def judge(self, addresses: pa.Array) -> pa.Array:
        raw_addresses = addresses.to_pylist()
        first_matches = np.full(len(addresses), len(self._outcomes) - 1)
        for as_written, (automaton, rule_indices) in self._automata.items():
            match_inputs = (
                raw_addresses
                if as_written
                else list(map(canonical_form, raw_addresses))
            )
            first_matches = np.minimum(
                first_matches, rule_indices[automaton.first_match(match_inputs)]
            )
        return self._outcomes.take(first_matches)


def _match_rules(
    df: DataFrame, rules: Sequence[UrlRule], default: Verdict, url: str
) -> Column:
    shared_rules = share(df.sparkSession, _RuleSet(rules, default))
    match_udf = text_function(
        lambda addresses: shared_rules.value.judge(addresses),
        "rule string, verdict string, glob string",
    )
    return match_udf(F.concat(extract_host(F.col(url)), extract_path(F.col(url))))


def _normalize_percent_escape(match: re.Match) -> str:
    char = chr(int(match[1], 16))
    return char if char in _UNRESERVED else match[0].upper()


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
