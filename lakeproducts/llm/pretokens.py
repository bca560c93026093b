"""Pre-tokenization: splitting texts into the words that byte-level BPE encodes independently.

Split patterns use the Unicode letter and digit classes, which grow with every Unicode version.
Models expect tiktoken's splits, and its Unicode tables may be older than those of the `regex`
package used here.
"""

import sys
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNICODE_NONCHARACTER = "\uffff"


@cache
def _build_unassigned_char_class() -> str:
    """Build a regex character class of the letters and digits tiktoken treats as unassigned."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "characters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    known_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    unassigned_chars = {
        _UNICODE_NONCHARACTER,
        *regex.findall(_LETTER_OR_DIGIT, all_chars),
    }.difference(known_chars)
    consecutive_groups = groupby(
        enumerate(sorted(unassigned_chars)), lambda item: ord(item[1]) - item[0]
    )
    runs = ([character for _, character in run] for _, run in consecutive_groups)
    return "[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "]"


@dataclass(frozen=True)
class Pretokenizer:
    """Splits text into `pattern` matches, treating the character class `newer` as unassigned."""

    pattern: str
    newer: str = field(default_factory=_build_unassigned_char_class)

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into UTF-8 encoded pre-tokens. `texts` must not contain nulls."""
        word_pattern = regex.compile(self.pattern)

        def split_text(text: str, has_unassigned: bool) -> list[str]:
            if not has_unassigned:
                return word_pattern.findall(text)
            masked = regex.sub(self.newer, _UNICODE_NONCHARACTER, text)
            return [
                text[match.start() : match.end()]
                for match in word_pattern.finditer(masked)
            ]

        unassigned_flags = pc.match_substring_regex(texts, self.newer).to_pylist()
        return pa.array(
            map(split_text, texts.to_pylist(), unassigned_flags), pa.list_(pa.binary())
        )
