"""Classify URLs by keyword, without reading page content.

An Aho-Corasick automaton matches all terms of a weighted vocabulary in a single pass over each URL.
Matches must be bounded by non-letters, so ``sussex`` doesn't match ``sex``. Host and path rules override
the vocabulary for known sites. Rules use hash lookups, so a long list does not increase the cost per URL.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import make_chunked_udf, decoded
from riskframe.llm.columns import (
    ascii_lower,
    utf8_bytes,
    text_or_empty,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
MAX_TERMS = 1_000_000
MAX_RULES = 1_000_000

# Terms that identify adult, gambling, drug-selling and piracy sites with a single match.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "casino",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
)
# Terms that also have legitimate uses, weighted by how strongly they indicate such sites or spam.
SOFT_TERMS = {
    **dict.fromkeys(("adult", "sex", "nude", "escort", "erotic", "nsfw"), 1.5),
    **dict.fromkeys(
        ("bet", "bets", "betting", "poker", "slots", "jackpot", "roulette", "lottery"),
        1.5,
    ),
    **dict.fromkeys(
        ("pills", "steroids", "payday", "replica", "keygen", "torrent", "spam"), 1.5
    ),
    **dict.fromkeys(
        (
            "ads",
            "track",
            "tracker",
            "click",
            "popup",
            "webcam",
            "dating",
            "pharmacy",
            "loans",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("free", "cheap", "win", "bonus", "hot", "live", "cash", "farm", "x"), 0.5
    ),
}


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any ``strict`` term, or multiple distinct ``soft`` terms totalling ``soft_limit`` or more."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def filter_urls(
    pages: DataFrame,
    url_col: str = "url",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    rules: Sequence[UrlRule] = (),
) -> DataFrame:
    """Add a ``verdict`` column (``allow`` or ``block``) and the supporting match details for each URL.

    ``host`` follows the first ``://`` and is ASCII-lowercased; ``path`` extends from the host to any query
    or fragment. Both are empty without ``://``. ``rule`` is the longest matching rule, or null, with ties
    going to the longer host and then to block rules. If no rule matches, the verdict comes from matching the
    vocabulary case-insensitively against the full percent-decoded URL. ``strict_hits`` and ``soft_hits``
    count the distinct matched ``terms``, and ``soft_weight`` is the total weight of the soft matches.

    Null and empty URLs are allowed. Rows are processed independently, with no shuffle and in time linear
    in URL length, so duplicates are preserved. Existing columns are kept unless an output column has the
    same name. Empty input produces empty output.
    """
    if len(vocabulary.strict) + len(vocabulary.soft) > MAX_TERMS:
        raise ValueError(
            f"A vocabulary goes to every executor, so it may hold {MAX_TERMS} terms at most"
        )
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"The rules go to every executor, so there may be {MAX_RULES} at most"
        )
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    matcher = pages.sparkSession.sparkContext.broadcast(
        _UrlMatcher(vocabulary, _RuleIndex(rules))
    )
    classify_udf = make_chunked_udf(
        pages.sparkSession,
        lambda *columns: matcher.value.judge_all(*columns),
        _UrlMatcher.RESULT,
    )

    raw_host, path = (
        F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = ascii_lower(raw_host)
    return with_struct_fields(
        pages,
        classify_udf(utf8_bytes(url_col), utf8_bytes(host), utf8_bytes(path))
        .withField("host", host)
        .withField("path", path),
    )


def _precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


class _RuleIndex:
    """URL rules indexed by UTF-8 encoded host and path."""

    def __init__(self, rules: Sequence[UrlRule]):
        sorted_rules = sorted(rules, key=_precedence)
        self._rules = {
            (rule.host.encode().lower(), rule.path.encode()): rule
            for rule in sorted_rules
        }
        self._path_lengths: dict[bytes, set[int]] = {}
        for host, path in self._rules:
            self._path_lengths.setdefault(host, set()).add(len(path))
        self._max_labels = max(
            (host.count(b".") + 1 for host in self._path_lengths), default=0
        )

    def longest(self, host: bytes, path: bytes) -> UrlRule | None:
        return max(self._fitting(host, path), key=_precedence, default=None)

    def _fitting(self, host: bytes, path: bytes) -> Iterator[UrlRule]:
        labels = host.rsplit(b".", self._max_labels)
        for domain in (b".".join(labels[start:]) for start in range(len(labels))):
            for length in self._path_lengths.get(domain, ()):
                if rule := self._rules.get((domain, path[:length])):
                    yield rule


class _UrlMatcher:
    """Classifies URLs using a vocabulary compiled into an automaton, with host and path rules as overrides."""

    RESULT = (
        "struct<verdict: string, rule: string, strict_hits: long, soft_hits: long, soft_weight: double, "
        "terms: array<string>>"
    )

    def __init__(self, vocabulary: Vocabulary, rules: _RuleIndex):
        self.rules = rules
        self.strict = {term.casefold() for term in vocabulary.strict}
        self.soft = {
            term.casefold(): weight for term, weight in vocabulary.soft.items()
        }
        self.soft_limit = vocabulary.soft_limit
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft.keys():
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()

    def judge_all(self, urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        fields = {
            "verdict": pa.string(),
            "rule": pa.string(),
            "strict_hits": pa.int64(),
            "soft_hits": pa.int64(),
            "soft_weight": pa.float64(),
            "terms": pa.list_(pa.string()),
        }
        rules = map(self.rules.longest, hosts.to_pylist(), paths.to_pylist())
        return pa.array(map(self._judge, decoded(urls), rules), pa.struct(fields))

    def _judge(self, url: str, rule: UrlRule | None) -> tuple:
        terms = sorted(self._terms_in(f" {unquote(url).casefold()} "))
        weights = [self.soft[term] for term in terms if term not in self.strict]
        strict_hits = len(terms) - len(weights)
        is_blocked = strict_hits > 0 or (
            len(weights) > 1 and sum(weights) >= self.soft_limit
        )
        verdict, rule_name = (
            (rule.verdict, rule.host + rule.path)
            if rule
            else (BLOCK if is_blocked else ALLOW, None)
        )
        return verdict, rule_name, strict_hits, len(weights), sum(weights), terms

    def _terms_in(self, padded_url: str) -> set[str]:
        matches = self.automaton.iter(padded_url) if len(self.automaton) else ()
        return {
            term
            for end, term in matches
            if not (
                padded_url[end - len(term)].isalpha() or padded_url[end + 1].isalpha()
            )
        }
