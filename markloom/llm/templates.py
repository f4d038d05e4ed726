"""Convert texts to templates: replace numbers, names and units with typed placeholders, keeping a hash of each value."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markloom.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    positions_in_segments,
    split_words,
    segment_sums,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Common units of length, mass, volume, time, speed, temperature, money and data.
UNIT_WORDS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons pint pints cup cups
    ms second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit kelvin percent
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    byte bytes kb mb gb tb
""".split()
# Common sentence-initial English words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every explain find for from
    given he her his how i if in is it its let of on or our she since so solve suppose that the their then there
    these they this to was we were what when where which while who why with write you your
""".split()
# Additional word separators: typographic quotes, dashes, ellipsis, inverted marks, currency signs and no-break space.
NON_ASCII_SEPARATORS = "‘’‚“”„«»–—…¿¡€£¥\N{NO-BREAK SPACE}"

_NUMBERS, _UNITS, _OPENERS = (
    pa.array(words, pa.large_string())
    for words in (NUMBER_WORDS, UNIT_WORDS, SENTENCE_OPENERS)
)
_PLACEHOLDERS = hash_strings(pa.array(["", "<number>", "<name>", "<unit>"]))


class Tokens(NamedTuple):
    """Parallel arrays of each token's match hash, slot value hash (0 for a literal word) and text index."""

    hashes: np.ndarray
    values: np.ndarray
    owners: np.ndarray


def canonicalise(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenise valid UTF-8 texts into word tokens and template tokens, ignoring case, whitespace and punctuation.

    A number is a number word or starts with a digit. A name is any other capitalised word that is not a unit or common
    sentence opener. Adjacent words of the same type, as in ``1,250.5`` or ``Mary Ann``, are merged into one slot.
    """
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION, lower=False)
    encoded = words.spelled().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_string())
    if pc.any(pc.match_substring_regex(vocab, f"[{NON_ASCII_SEPARATORS}]")).as_py():
        return canonicalise(
            pc.replace_substring_regex(texts, f"[{NON_ASCII_SEPARATORS}]", " ")
        )
    vocab_lower = pc.utf8_lower(vocab)
    vocab_idx = encoded.indices.to_numpy()
    word_tokens = Tokens(
        hash_strings(vocab_lower)[vocab_idx],
        np.zeros(len(vocab_idx), np.uint64),
        words.owners,
    )
    return word_tokens, _fill_slots(
        words, word_tokens, _slot_types(vocab, vocab_lower)[vocab_idx]
    )


def _slot_types(vocab: pa.Array, vocab_lower: pa.Array) -> np.ndarray:
    first_chars = pc.utf8_slice_codeunits(vocab, 0, 1)
    type_masks = {
        NUMBER: pc.or_(pc.utf8_is_digit(first_chars), pc.is_in(vocab_lower, _NUMBERS)),
        UNIT: pc.is_in(vocab_lower, _UNITS),
        NAME: pc.and_not(
            pc.utf8_is_upper(first_chars), pc.is_in(vocab_lower, _OPENERS)
        ),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        list(type_masks),
        LITERAL,
    )


def _fill_slots(words: Words, tokens: Tokens, types: np.ndarray) -> Tokens:
    merge_candidates = (
        np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != LITERAL)) + 1
    )
    prev_ends = words.starts[merge_candidates - 1] + words.lengths[merge_candidates - 1]
    is_start = np.ones(len(types), bool)
    is_start[
        merge_candidates[
            (words.starts[merge_candidates] == prev_ends + 1)
            & np.isin(words.data[prev_ends], list(b" .,-/:'"))
        ]
    ] = False
    starts = np.flatnonzero(is_start)
    offsets = np.append(starts, len(types))

    # Weight each word hash by its position in the slot so that 1.5 and 5.1 hash differently.
    weighted = tokens.hashes * (
        positions_in_segments(np.diff(offsets)).astype(np.uint64)
        * (GOLDEN_GAMMA << np.uint64(1))
        + 1
    )
    is_slot = types[starts] != LITERAL
    values = np.where(is_slot, segment_sums(weighted, offsets) | 1, 0)
    return Tokens(
        np.where(is_slot, _PLACEHOLDERS[types[starts]], tokens.hashes[starts]),
        values,
        tokens.owners[starts],
    )
