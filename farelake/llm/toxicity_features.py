"""Dense feature extraction for the toxicity classifier, computed over batches of full texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import from_blobs

# Common English insults and swear words. The rest of the lexicon is learned from the labels.
SEED_WORDS = """
    asshole bastard bitch bullshit creep cretin disgusting dumb dumbass fool freak fuck fucking
    idiot idiots imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag shit
    stupid ugly vermin worthless
""".split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're du dich dir dein deine euch tu toi vous votre tú usted ustedes
""".split()
# Digits and symbols substituted for letters (leetspeak).
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

LEXICONS = ("seed", "likely_word", "sure_word", "likely_stem", "sure_stem")
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in LEXICONS
        for measure in ("density", "variety")
    ),
    "evidence_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)
LEXICON_SCHEMA = pa.schema({"term": pa.string(), "evidence": pa.float64()})

# Log-likelihood ratio thresholds (against the base rate) for likely and high-confidence toxic terms.
LIKELY_EVIDENCE, SURE_EVIDENCE = 7.0, 14.0

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"[a-z][0-9@$!*._-]+[a-z]|^[0-9][a-z]{{3}}|{_REPEATED_LETTER_PATTERN}"
)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _deobfuscate(words: pa.Array) -> pa.Array:
    for symbol, letter in LOOKALIKES.items():
        words = pc.replace_substring(words, symbol, letter)
    for letter in string.ascii_lowercase:
        words = pc.replace_substring_regex(words, f"{letter}{{3,}}", letter)
    return pc.replace_substring_regex(words, "[*._-]", "")


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, `owners` holds the index of its text and `kinds` its index into `spellings`,
    the vocabulary of distinct raw tokens. String operations run once per vocabulary entry.
    `words` holds the normalised entries: lowercased, stripped of surrounding punctuation and
    deobfuscated where `disguised` is set.
    """

    n_texts: int
    owners: np.ndarray
    kinds: np.ndarray
    spellings: pa.Array
    words: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise `texts` on whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        text_ids = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )
        encoded = token_lists.flatten().dictionary_encode()
        vocab = encoded.dictionary
        vocab_ids = encoded.indices.to_numpy().astype(np.intp)
        is_nonempty = vocab_ids != vocab.index("").as_py()
        words = pc.utf8_trim(pc.utf8_lower(vocab), _PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
        words = pc.replace_with_mask(
            words, is_obfuscated, _deobfuscate(words.filter(is_obfuscated))
        )
        return cls(
            len(texts),
            text_ids[is_nonempty],
            vocab_ids[is_nonempty],
            vocab,
            words,
            _to_numpy_mask(is_obfuscated),
        )

    def terms(self) -> Iterator[tuple[str, pa.Array]]:
        """Yield candidate lexicon terms with their type tag: words, then stems of each length."""
        yield "=", self.words
        for length in _STEM_LENGTHS:
            yield str(length), pc.utf8_slice_codeunits(self.words, 0, length)

    def where(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return the indices of tokens whose vocabulary entry is selected by `vocab_mask`."""
        return np.flatnonzero(vocab_mask[self.kinds])

    def per_text(
        self, indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the tokens at `indices` per text, or sum their vocabulary entries' `weights`."""
        weights = None if weights is None else weights[self.kinds[indices]]
        return np.bincount(self.owners[indices], weights, self.n_texts)

    def distinct(self, indices: np.ndarray) -> np.ndarray:
        """Deduplicate token `indices` by text and normalised word."""
        word_ids = (
            self.words.take(self.kinds[indices]).dictionary_encode().indices.to_numpy()
        )
        return indices[
            np.unique(self.owners[indices] << 32 | word_ids, return_index=True)[1]
        ]


def count_terms(
    texts: pa.Array, classes: np.ndarray, n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield terms and a class-by-term count matrix, counting each distinct word once per text."""
    tokens = Tokens.of(texts)
    distinct_indices = tokens.distinct(np.arange(len(tokens.kinds)))
    vocab_ids = tokens.kinds[distinct_indices]
    classes = classes.astype(np.intp)[tokens.owners[distinct_indices]]
    for tag, terms in tokens.terms():
        encoded = terms.dictionary_encode()
        n_terms = len(encoded.dictionary)
        flat_indices = classes * n_terms + encoded.indices.to_numpy()[vocab_ids]
        counts = np.bincount(flat_indices, minlength=n_classes * n_terms).reshape(
            n_classes, n_terms
        )
        yield pc.binary_join_element_wise(tag, encoded.dictionary, ""), counts


def _lookup_evidence(lexicon: pa.Table, tag: str, terms: pa.Array) -> np.ndarray:
    entries = lexicon.filter(pc.starts_with(lexicon["term"], tag))
    untagged_terms = pc.utf8_slice_codeunits(entries["term"].combine_chunks(), 1)
    indices = pc.index_in(terms, value_set=untagged_terms).fill_null(-1).to_numpy()
    return np.append(entries["evidence"].to_numpy(), 0)[indices]


def _byte_rates(texts: pa.Array, *alphabets: str) -> Iterator[np.ndarray]:
    offsets, data = from_blobs(texts, np.uint8)
    for alphabet in alphabets:
        mask = data.tobytes().translate(
            bytes(chr(byte) in alphabet for byte in range(256))
        )
        counts = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
        yield counts / np.maximum(np.diff(offsets), 1)


def dense_features(texts: pa.Array, lexicon: pa.Table) -> np.ndarray:
    """Compute one row of `FEATURES` per text. An empty text produces all zeros."""
    tokens = Tokens.of(texts)
    n_words = np.maximum(np.bincount(tokens.owners, minlength=len(texts)), 1)
    word_evidence, *evidence_by_length = (
        _lookup_evidence(lexicon, tag, terms) for tag, terms in tokens.terms()
    )
    stem_evidence = np.max(evidence_by_length, axis=0)
    lexicon_masks = {
        "seed": _to_numpy_mask(pc.is_in(tokens.words, pa.array(SEED_WORDS))),
        "likely_word": word_evidence >= LIKELY_EVIDENCE,
        "sure_word": word_evidence >= SURE_EVIDENCE,
        "likely_stem": stem_evidence >= LIKELY_EVIDENCE,
        "sure_stem": stem_evidence >= SURE_EVIDENCE,
    }
    columns = {"log_words": np.log(n_words)}
    for name, mask in lexicon_masks.items():
        hits = tokens.where(mask)
        columns[f"{name}_density"] = tokens.per_text(hits) / n_words
        columns[f"{name}_variety"] = tokens.per_text(tokens.distinct(hits))
    hits = tokens.where(np.any(list(lexicon_masks.values()), axis=0))
    weights = np.log1p(np.maximum(word_evidence, stem_evidence)) ** 2
    columns["evidence_density"] = tokens.per_text(hits, weights) / n_words

    pronouns = tokens.where(
        _to_numpy_mask(pc.is_in(tokens.words, pa.array(SECOND_PERSON)))
    )
    columns["second_person_rate"] = tokens.per_text(pronouns) / n_words
    proximity = columns["second_person_proximity"] = np.zeros(len(texts))
    for side in (-1, 0) if len(pronouns) else ():
        nearest = pronouns.take(np.searchsorted(pronouns, hits) + side, mode="clip")
        in_same_text = tokens.owners[nearest] == tokens.owners[hits]
        np.maximum.at(
            proximity,
            tokens.owners[hits],
            in_same_text / np.maximum(abs(nearest - hits), 1),
        )

    is_all_caps = pc.and_(
        pc.ascii_is_upper(tokens.spellings),
        pc.greater(pc.binary_length(tokens.words), 2),
    )
    columns["shouting_rate"] = (
        tokens.per_text(tokens.where(_to_numpy_mask(is_all_caps))) / n_words
    )
    columns["obfuscation_rate"] = (
        tokens.per_text(tokens.where(tokens.disguised)) / n_words
    )
    rates = _byte_rates(texts, string.ascii_uppercase, string.punctuation, "!?")
    columns.update(zip(("capital_rate", "punctuation_rate", "exclamation_rate"), rates))
    return np.column_stack([columns[name] for name in FEATURES])
