"""Tokenization of text into templates: literal words plus slots for numbers, names and units.

"Tom walks 3 km" and "Maria walks twelve miles" share the template NAME walks NUMBER UNIT.
Case, punctuation and whitespace are ignored, except that capitalized words are treated as names.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import sizes_to_offsets, concat_ranges
from tillhouse.llm.words import Words, split_words, xxh64

WORD, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion. Plurals with an added "s" also match.
UNIT_NAMES = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile
    milligram gram kilogram tonne ton ounce pound lb
    millilitre milliliter litre liter cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso degree
""".split()
UNIT_SIGNS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l sec min hr mph kph
    $ € £ ¥ ₹ usd eur gbp yen % percent °
""".split()

_UNITS = [*UNIT_NAMES, *[f"{name}s" for name in UNIT_NAMES], *UNIT_SIGNS]
_OUTER_PUNCTUATION = string.punctuation.replace("$", "").replace("%", "")
_TOKEN_OR_OTHER = r"(\pN+(?:[.,:/]\pN+)*|[\pL\pM]+|[\p{Sc}%°])|."


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch: each token's text index, position, kind and two hashes.

    ``spellings`` is the hash of the lowercased token. ``shapes`` is the same hash for literal
    words, and a hash of the kind alone for slots.
    """

    owners: np.ndarray
    places: np.ndarray
    kinds: np.ndarray
    spellings: np.ndarray
    shapes: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts, splitting and classifying each distinct word only once."""
    words = split_words(texts)
    vocabulary, word_ids = words.encoded()
    vocab_tokens = _split_into_tokens(vocabulary)
    lowercased = pc.utf8_lower(vocab_tokens.words)
    kinds = _classify_tokens(vocab_tokens.words, lowercased)
    token_hashes = xxh64(lowercased)
    placeholder_hashes = xxh64(pa.array(["", "<number>", "<unit>", "<name>"]))
    template_hashes = np.where(kinds == WORD, token_hashes, placeholder_hashes[kinds])

    tokens_per_word = vocab_tokens.counts[word_ids]
    token_ids = concat_ranges(
        sizes_to_offsets(vocab_tokens.counts)[word_ids], tokens_per_word
    )
    text_indices = np.repeat(words.owners, tokens_per_word)
    counts = words.total(tokens_per_word)
    positions = concat_ranges(np.zeros_like(counts), counts)
    return Tokens(
        text_indices,
        positions,
        kinds[token_ids],
        token_hashes[token_ids],
        template_hashes[token_ids],
        counts,
    )


def merge_slots(tokens: Tokens) -> Tokens:
    """Merge adjacent slots of the same kind, such as "Mary Ann" or "two hundred fifty"."""
    kinds = tokens.kinds
    starts = np.flatnonzero(
        (kinds == WORD) | (kinds != np.roll(kinds, 1)) | (tokens.places == 0)
    )
    counts = np.diff(np.searchsorted(starts, sizes_to_offsets(tokens.counts)))
    return Tokens(
        owners=tokens.owners[starts],
        places=concat_ranges(np.zeros_like(counts), counts),
        kinds=kinds[starts],
        spellings=np.add.reduceat(tokens.spellings, starts),
        shapes=tokens.shapes[starts],
        counts=counts,
    )


def _split_into_tokens(words: pa.Array) -> Words:
    """Split words into tokens. Most are alphabetic after trimming punctuation and skip the regex."""
    trimmed = pc.ascii_trim(words, _OUTER_PUNCTUATION)
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    normalized = pc.utf8_normalize(trimmed.filter(needs_regex), "NFKC")
    delimited = pc.replace_substring_regex(normalized, _TOKEN_OR_OTHER, r"\1 ")
    return split_words(pc.replace_with_mask(trimmed, needs_regex, delimited))


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    first_chars = pc.utf8_slice_codeunits(tokens, 0, 1)
    conditions = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(first_chars),
            pc.is_in(lowercased, pa.array(NUMBER_WORDS)),
        ),
        UNIT: pc.is_in(lowercased, pa.array(_UNITS)),
        NAME: pc.utf8_is_upper(first_chars),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), WORD).astype(np.int8)
