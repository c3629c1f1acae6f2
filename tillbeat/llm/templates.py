"""Normalize texts into canonical templates by replacing numbers, names and units with typed placeholders.

"Tom walks 5 km" and "Mary Ann walks twelve miles" both become ``NAME walks NUMBER UNIT``. Case, punctuation and
whitespace are ignored. Each slot keeps a hash of the replaced words as its value. Names are detected by
capitalization, which is lost if a copy changes case, so every text also gets a second template with names unmasked.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbeat.llm.words import (
    Words,
    strings_to_buffers,
    buffers_to_strings,
    hash_strings,
    lengths_to_offsets,
    random_keys,
    ngram_hashes,
)

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and ratio. Currency, percent and degree signs are units too.
UNIT_WORDS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters
    metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mi mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds min minute minutes hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp percent degree degrees
""".split()

# Gendered pronouns are masked because they change when a name is substituted.
PRONOUNS = "he she him her his hers".split()

# Words that are capitalized at the start of a sentence and are never treated as names.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from given how i if in is
    it let of on or so suppose that the then there these they this to we what when where which while who why with you
""".split()

_SEPARATOR, _LETTER, _DIGIT, _SIGN = range(4)
_PLACEHOLDERS = random_keys(1, 5)


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its character class. Unit signs, kana and Han characters are single-character words."""
    class_by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
    categories = map(unicodedata.category, map(chr, range(0x20000)))
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    classes[:0x20000] = [
        _SIGN if code == "Sc" else class_by_category.get(code[0], _SEPARATOR)
        for code in categories
    ]
    classes[[ord("%"), ord("°")]] = _SIGN
    # Kana and CJK ideograph blocks: these scripts don't separate words with spaces.
    classes[0x3041:0x30FB] = classes[0x3400:0xA000] = classes[0x20000:0x32000] = _SIGN
    return classes


def _tokenize_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, runs of digits (including inner periods and commas) and single signs."""
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    data, text_offsets = strings_to_buffers(
        pc.binary_join_element_wise(texts, empty, newline)
    )
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = _build_character_classes()[code_points]
    punct_indices = np.flatnonzero(
        (code_points == ord(".")) | (code_points == ord(","))
    )
    classes[
        punct_indices[
            (classes[punct_indices - 1] == _DIGIT)
            & (classes[punct_indices + 1] == _DIGIT)
        ]
    ] = _DIGIT

    starts = np.flatnonzero(
        np.append(True, classes[1:] != classes[:-1]) | (classes == _SIGN)
    )
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(byte_offsets, text_offsets))
    )
    return Words.chosen(
        buffers_to_strings(data, byte_offsets),
        text_indices,
        classes[starts] != _SEPARATOR,
        len(texts),
    )


def _classify_vocabulary(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(vocabulary), "ß", "ss")
    initials = pc.utf8_slice_codeunits(vocabulary, 0, 1).dictionary_encode()

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, pa.array(word_list, casefolded.type)))

    def starts_with(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(initials.dictionary, pattern), bool)[
            initials.indices.to_numpy()
        ]

    kind_masks = {
        NUMBER: starts_with(r"\pN") | is_in(NUMBER_WORDS),
        UNIT: starts_with(r"[\p{Sc}%°]") | is_in(UNIT_WORDS),
        PRONOUN: is_in(PRONOUNS),
        NAME: starts_with(r"\p{Lu}") & ~is_in(SENTENCE_STARTERS),
    }
    return np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
        np.int8
    ), hash_strings(casefolded)


@dataclass(frozen=True)
class Template:
    """Ordered tokens for a batch of texts. A token is a literal word or a slot of one or more words of the same kind.

    Each token has a text index (``owner``), a ``kind``, a hash of its words (``value``) and a word range in its text.
    """

    masks_names: bool
    owner: np.ndarray
    kind: np.ndarray
    value: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray
    text_words: np.ndarray

    def windows(self, width: int, min_literals: int) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and hashes of each text's ``width``-token n-grams with at least ``min_literals`` literals."""
        is_literal = self.kind == LITERAL
        hashes = ngram_hashes(
            np.where(is_literal, self.value, _PLACEHOLDERS[self.kind]), width
        )
        cum_literals = lengths_to_offsets(is_literal)
        count = len(hashes)
        same_text = self.owner[:count] == self.owner[width - 1 : width - 1 + count]
        starts = np.flatnonzero(
            same_text
            & (
                cum_literals[width : width + count] - cum_literals[:count]
                >= min_literals
            )
        )
        return starts, hashes[starts]


def build_templates(texts: pa.Array) -> Iterator[Template]:
    """Yield two templates for a batch of texts: one with names masked and one with names kept as literals."""
    words = _tokenize_words(texts)
    word_kinds, word_hashes = (
        column[words.ids] for column in _classify_vocabulary(words.vocabulary)
    )
    word_counts = words.per_text()
    for masks_names in (True, False):
        kinds = (
            word_kinds
            if masks_names
            else np.where(word_kinds == NAME, LITERAL, word_kinds)
        )
        is_token_start = kinds == LITERAL
        is_token_start[:1] = True
        is_token_start[1:] |= (kinds[1:] != kinds[:-1]) | (
            words.owner[1:] != words.owner[:-1]
        )
        starts = np.flatnonzero(is_token_start)
        text_indices = words.owner[starts]
        ends = np.append(starts[1:], len(kinds))[: len(starts)]
        offsets = lengths_to_offsets(word_counts)[text_indices]
        hashes = np.add.reduceat(word_hashes, starts)
        yield Template(
            masks_names,
            text_indices,
            kinds[starts],
            hashes,
            starts - offsets,
            ends - offsets,
            word_counts,
        )
