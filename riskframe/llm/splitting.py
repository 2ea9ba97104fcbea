"""Pre-tokenize text into the pieces that byte-level BPE merges independently.

Which characters are letters or digits depends on the Unicode version, and ``regex`` may support a newer one than
``tiktoken``, which rank files are built for. Token ids must match between training and inference, so characters
that ``tiktoken`` doesn't support are matched as unassigned code points here too.
"""

import functools
import sys

import numpy as np
import regex
import tiktoken

from riskframe.llm.batches import to_code_points

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = 0xFFFF


class PreTokenizer:
    """Splits text into the matches of a regex pattern."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not capture groups")
        self._is_too_recent = np.zeros(sys.maxunicode + 1, bool)
        self._is_too_recent[to_code_points(_find_unsupported_characters())] = True

    def split(self, text: str) -> list[str]:
        """Return the text's pre-tokens in order."""
        code_points = to_code_points(text)
        is_unsupported = self._is_too_recent.take(code_points)
        if not is_unsupported.any():
            return self._pattern.findall(text, concurrent=False)
        masked_text = _code_points_to_text(
            np.where(is_unsupported, _UNASSIGNED, code_points)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


@functools.cache
def _find_unsupported_characters() -> str:
    """Return the characters that are assigned in ``regex``'s Unicode version but not in ``tiktoken``'s."""
    non_surrogate_chars = _code_points_to_text(
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    )
    assigned_chars = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", non_surrogate_chars))
    # Without merges, the token ids are the raw bytes of the pattern's matches.
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(probe_encoding.encode_ordinary(assigned_chars)).decode()


def _code_points_to_text(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")
