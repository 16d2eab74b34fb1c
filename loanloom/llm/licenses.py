"""Detect license statements in paragraphs and classify them by license family.

A multinomial logistic regression on word unigrams and bigrams classifies every paragraph. The `unknown` class covers
ordinary prose and licenses outside the known families. A temperature and an offset for that class are calibrated on
held-out paragraphs, which include licenses not seen in training. Each prediction is then confirmed by comparing the
paragraph with the family's templates.

A paragraph may state several licenses, so each candidate paragraph is also classified sentence by sentence. A sentence
that matches the templates of several families is classified once per family, with the other matches removed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import annotate, decode
from loanloom.llm.fitting import SparseMatrix, minimize, softmax
from loanloom.llm.license_texts import (
    OTHER_LICENSE_NAMES,
    PROPRIETARY,
    TEMPLATES,
    UNKNOWN,
    generate_example_paragraphs,
)
from loanloom.llm.shingles import split_normalized_words

L2_PENALTY = 0.1
TRAINING_STEPS = 80
EXAMPLES_PER_FAMILY = 120

# Minimum probability to report a finding, and minimum template similarity to confirm it.
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# Minimum bigram count for a paragraph to score as a full excerpt of a long template.
_MIN_EXCERPT_LENGTH = 8

# A line continues onto the next if it has a typical hard-wrap length and ends mid-sentence.
_WRAPPED_LINE = r"[^\n]{40,120}(?<![.!?\r])\r?\n(?=[^\w\n]*\w)"
_PARAGRAPH = re.compile(rf"(?:{_WRAPPED_LINE})*[^\n]+")
_SENTENCE_END = re.compile(r"(?<=[.!?;])\s+(?=[A-Z])")
_CONJUNCTIONS = (b"and", b"or")
_FINDING_SCHEMA = "struct<start: long, end: long, family: string, probability: double, similarity: double, confirmed: boolean>"

Examples = Iterable[tuple[str, str]]


def _tokenize(paragraph: str) -> list[bytes]:
    return split_normalized_words(paragraph.encode())


def _ngrams(words: list[bytes]) -> Iterator:
    return chain(words, pairwise(words))


def _build_feature_matrix(
    paragraphs: Iterable[list[bytes]], vocabulary: Mapping
) -> SparseMatrix:
    feature_indices = (
        sorted(map(vocabulary.get, vocabulary.keys() & _ngrams(words)))
        for words in paragraphs
    )
    return SparseMatrix.of_ones(list(feature_indices), len(vocabulary))


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated license classifier with each family's tokenized templates. The first family is `unknown`."""

    families: Sequence[str]
    columns: Mapping
    weights: np.ndarray
    bias: np.ndarray
    templates: Mapping[str, Sequence[list[bytes]]]

    def probabilities(self, paragraphs: Iterable[str]) -> np.ndarray:
        """Return one row of family probabilities per paragraph."""
        return self._classify(
            _build_feature_matrix(map(_tokenize, paragraphs), self.columns)
        )

    def similarity(self, words: list[bytes], family: str) -> float:
        """Return the highest bigram overlap coefficient between `words` and any of the family's templates."""
        bigrams = set(pairwise(words))
        templates = (set(pairwise(template)) for template in self.templates[family])
        size = max(len(bigrams), _MIN_EXCERPT_LENGTH)
        return max(
            len(bigrams & template) / min(len(template) or 1, size)
            for template in templates
        )

    def describe(self, texts: list[bytes]) -> Iterator[tuple]:
        """Return the findings for each text as a single-column row."""
        paragraphs = [
            (row, match)
            for row, text in enumerate(texts)
            for match in _PARAGRAPH.finditer(decode(text))
        ]
        features = _build_feature_matrix(
            (_tokenize(match[0]) for _, match in paragraphs), self.columns
        )
        is_likely_license = self._classify(features)[:, 0] <= 1 - MIN_PROBABILITY
        findings = [[] for _ in texts]
        for row, match in compress(
            paragraphs, is_likely_license | (features @ self._opens_template > 1)
        ):
            findings[row] += (
                (*match.span(), *finding) for finding in self._findings(match[0])
            )
        return zip(findings)

    def _classify(self, features: SparseMatrix) -> np.ndarray:
        return softmax(features @ self.weights + self.bias)

    def _findings(self, paragraph: str) -> list[tuple[str, float, float, bool]]:
        """Return the families confirmed at sentence level, in order, plus the one predicted for the whole paragraph."""
        variants = [
            variant
            for sentence in _SENTENCE_END.split(paragraph)
            for variant in self._readings(_tokenize(sentence))
        ]
        candidates = [*variants, _tokenize(paragraph)]
        findings = {}
        probabilities = self._classify(_build_feature_matrix(candidates, self.columns))
        for row, column in zip(*np.nonzero(probabilities[:, 1:] >= MIN_PROBABILITY)):
            family = self.families[column + 1]
            similarity = self.similarity(candidates[row], family)
            if (is_confirmed := similarity >= MIN_SIMILARITY) or row == len(variants):
                findings.setdefault(
                    family, (probabilities[row, column + 1], similarity, is_confirmed)
                )
        return [(family, *evidence) for family, evidence in findings.items()]

    def _readings(self, words: list[bytes]) -> list[list[bytes]]:
        """Return one sentence variant per matched family, with that family's template replacing all matches.

        A sentence that matches fewer than two families is returned unchanged.
        """
        context, matches, insert_at, pos = [], {}, 0, 0
        while pos < len(words):
            length, family, template = max(
                self._aligned(words, pos), default=(1, None, None)
            )
            if family:
                matches.setdefault(family, template)
            else:
                context.append(words[pos])
                insert_at += not matches
            pos += length
        return (
            [
                context[:insert_at] + template + context[insert_at:]
                for template in matches.values()
            ]
            if len(matches) > 1
            else [words]
        )

    def _aligned(
        self, words: list[bytes], pos: int
    ) -> Iterator[tuple[int, str, list[bytes]]]:
        """Yield (length, family, template) for each match at `pos`. Names in a list ("MIT or ...") may omit "license"."""
        is_near_conjunction = any(
            word in _CONJUNCTIONS for word in words[max(pos - 2, 0) : pos + 2]
        )
        for family, template in self._by_first_word.get(words[pos], ()):
            if words[pos : pos + len(template)] == template:
                yield len(template), family, template
            elif is_near_conjunction and template[1:] == [b"license"]:
                yield 1, family, template

    @cached_property
    def _by_first_word(self) -> dict[bytes, list[tuple[str, list[bytes]]]]:
        index = {}
        for family, templates in self.templates.items():
            for template in filter(None, templates):
                index.setdefault(template[0], []).append((family, template))
        return index

    @cached_property
    def _opens_template(self) -> np.ndarray:
        leading_bigrams = {
            tuple(template[:2])
            for templates in self.templates.values()
            for template in templates
        }
        return np.array([ngram in leading_bigrams for ngram in self.columns], float)


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    probabilities = softmax(logits)
    return -np.sum(targets * np.log(probabilities + 1e-300)) / len(logits), (
        probabilities - targets
    ) / len(logits)


def _fit_softmax_regression(
    features: SparseMatrix, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shape = (features.shape[1] + 1, targets.shape[1])
    penalty = L2_PENALTY / len(targets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = np.split(parameters.reshape(shape), [1])
        loss, errors = _cross_entropy(features @ weights + bias, targets)
        gradient = np.vstack(
            [errors.sum(0), features.transposed @ errors + penalty * weights]
        )
        return loss + penalty / 2 * np.sum(weights**2), gradient.ravel()

    fitted = minimize(objective, np.zeros(shape).ravel(), TRAINING_STEPS).reshape(shape)
    return fitted[1:], fitted[0]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the logit scale and the offset of the `unknown` class on held-out paragraphs."""
    is_unknown = np.arange(targets.shape[1]) == 0
    # As in Platt scaling, label smoothing prevents overconfidence when the held-out set has no misclassifications.
    smoothing = 1 / (targets.sum(0).mean() + 2)
    targets = (1 - smoothing) * targets + smoothing / targets.shape[1]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            parameters[0] * logits + parameters[1] * is_unknown, targets
        )
        return loss, np.array([np.sum(errors * logits), errors[:, 0].sum()])

    scale, offset = minimize(objective, np.array([1.0, 0.0]), TRAINING_STEPS)
    return scale, offset * is_unknown


def fit_license_model(
    training: Examples, held_out: Examples, templates: Mapping[str, Sequence[str]]
) -> LicenseModel:
    """Train and calibrate a model on (paragraph, family) pairs. Each family is a key of `templates` or `unknown`."""
    families, training = [UNKNOWN, *templates], list(training)
    counts = Counter(
        ngram for paragraph, _ in training for ngram in _ngrams(_tokenize(paragraph))
    )
    vocabulary = {
        ngram: column
        for column, ngram in enumerate(
            ngram for ngram, count in counts.items() if count > 1
        )
    }

    def vectorize(examples: Examples) -> tuple[SparseMatrix, np.ndarray]:
        paragraphs, labels = zip(*examples)
        return (
            _build_feature_matrix(map(_tokenize, paragraphs), vocabulary),
            np.eye(len(families))[list(map(families.index, labels))],
        )

    weights, bias = _fit_softmax_regression(*vectorize(training))
    features, targets = vectorize(held_out)
    scale, offsets = _calibrate(features @ weights + bias, targets)
    tokenized_templates = {
        family: list(map(_tokenize, texts)) for family, texts in templates.items()
    }
    return LicenseModel(
        families,
        vocabulary,
        scale * weights,
        scale * bias + offsets,
        tokenized_templates,
    )


def fit_standard_license_model() -> LicenseModel:
    """Train a model of the common software and content licenses on variations of their standard wording."""
    training = generate_example_paragraphs(
        EXAMPLES_PER_FAMILY, OTHER_LICENSE_NAMES[::2], seed=1
    )
    return fit_license_model(
        training,
        generate_example_paragraphs(
            EXAMPLES_PER_FAMILY, OTHER_LICENSE_NAMES[1::2], seed=2
        ),
        TEMPLATES,
    )


def scan_licenses(
    documents: DataFrame, model: LicenseModel, *, text: str = "text"
) -> DataFrame:
    """Classify each paragraph (a single line or a run of hard-wrapped lines) and add three columns.

    - `findings`: one entry per `family` predicted for a paragraph, in text order, with the paragraph's `start` and
      `end` in code points, the `probability`, the template `similarity`, and whether that similarity `confirmed` it.
    - `licenses`: the sorted distinct confirmed families.
    - `license`: the first license granted, since later ones tend to be citations or to cover bundled components. It is
      `proprietary` only if rights are reserved and no license is granted, and `unknown` if there is no confirmed
      finding, as for null or empty text.
    """
    annotated_df = annotate(
        documents, text, f"findings array<{_FINDING_SCHEMA}>", lambda: model.describe
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    granted = F.array_remove(confirmed, PROPRIETARY)
    return annotated_df.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(confirmed)),
            "license": F.coalesce(
                F.get(granted, 0), F.get(confirmed, 0), F.lit(UNKNOWN)
            ),
        }
    )
