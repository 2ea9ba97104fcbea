"""Exact brute-force reference implementations of the corpus operators."""

import base64
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import tiktoken
import xxhash

from riskframe.llm.byte_bpe import SPLIT_PATTERN

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> list[str]:
    tokens = split_words(text)
    return [
        " ".join(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    ]


def text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for shingle in shingles(lowercased, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(hashes: Iterable[int], max_distance: int) -> set[tuple[int, int]]:
    pairs = itertools.combinations(sorted(set(hashes)), 2)
    return {
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicate substrings of ``window`` bytes and return each text's removed spans and remaining bytes."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window]
        for content in contents
        for i in range(len(content) - window + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return (
                14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        return pii_type == "email" or 10 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = (
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_match(pii_type, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def build_tiktoken_encoding(ranks: str | dict[bytes, int]) -> tiktoken.Encoding:
    if isinstance(ranks, str):
        entries = map(bytes.split, Path(ranks).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
