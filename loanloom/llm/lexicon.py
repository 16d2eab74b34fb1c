"""Map words to the word classes a tagger uses to generalize: given names, places, common words and so on."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

# Classes for words not in any gazetteer. Out-of-vocabulary words get one of the first three, according to how closely
# their spelling resembles common words.
FOREIGN, PARTLY_WORDLIKE, WORDLIKE, ORDINARY, PAST_TENSE, FIRST_LISTED = range(6)

_SUFFIXES = ("", "s", "es", "ing", "ly")


def _tetragrams(word: str) -> list[str]:
    return (
        [f" {word} "[i : i + 4] for i in range(max(len(word) - 1, 1))]
        if len(word) < 30
        else [word]
    )


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Gazetteer word classes (`listed`), the common vocabulary (`ordinary`) and its character `tetragrams`."""

    listed: Mapping[str, int]
    ordinary: frozenset[str]
    tetragrams: frozenset[str]

    @classmethod
    def of(
        cls, vocabulary: Collection[str] = (), *gazetteers: Collection[str]
    ) -> "Lexicon":
        """Build a lexicon from a lowercase vocabulary and optional gazetteers. Earlier gazetteers take precedence."""
        indexed_gazetteers = reversed(list(enumerate(gazetteers, FIRST_LISTED)))
        word_classes = {
            word.casefold(): class_id
            for class_id, words in indexed_gazetteers
            for word in words
        }
        return cls(
            word_classes,
            frozenset(vocabulary),
            frozenset(ngram for word in vocabulary for ngram in _tetragrams(word)),
        )

    def plain_group(self, word: str) -> int:
        """Return the class of a case-folded word using exact lookup only."""
        return self.listed.get(word) or (
            PAST_TENSE if word.endswith("ed") else ORDINARY
        ) * (word in self.ordinary)

    def group(self, word: str) -> int:
        """Return the class of a case-folded word, falling back to suffix stripping and n-grams if it is unknown."""
        if class_id := self.plain_group(word):
            return class_id
        if len(word) > 5 and any(
            word.removesuffix(suffix) in self.ordinary for suffix in _SUFFIXES
        ):
            return ORDINARY
        ngrams = _tetragrams(word)
        known_ratio = sum(map(self.tetragrams.__contains__, ngrams)) / len(ngrams)
        return (
            WORDLIKE
            if known_ratio > 0.85
            else PARTLY_WORDLIKE if known_ratio > 0.5 else FOREIGN
        )
