"""Generate labeled training data for the standard PII tagger.

Examples embed synthetic PII in real code, English text and pseudo-words. Every person and secret is generated. Many
names are spliced from two others, so that the tagger also learns to detect out-of-vocabulary names from their context
and from how little they resemble ordinary words.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from random import Random
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from loanloom.llm import pii_words as words
from loanloom.llm.crf import Span
from loanloom.llm.lexicon import Lexicon
from loanloom.llm.natural_text import load_library_pages, count_lower_case_words
from loanloom.llm.token_features import NAME_PARTICLES

# Templates whose slots are filled by `_TemplateFiller`.
NAME_CONTEXT_TEMPLATES = (
    *["{title} {surname}", "{title} {person}", "Dear {anyone},"] * 2,
    *(
        "Hi {given},",
        "my name is {anyone}",
        "My name is {person}",
        "Name: {person}\n",
        "From: {person}\n",
    ),
    *(
        "please contact {anyone}",
        "written by {person}",
        "signed by {person}",
        "Regards,\n{anyone}\n",
    ),
)
PERSON_TEMPLATES = (
    *(
        "{person} {deed} {text}.",
        "{person} {encounter} {person} {text}.",
        '"{Text}," {deed} {person}.',
    ),
    *(
        "{Text} {encounter} {person} in {place}.",
        "{Opener} {person} {deed} {text}.",
        "{person}'s {text}.",
    ),
    *(
        "The {role}, {person}, {text}.",
        "{person}, a {role} at {body}, {deed} {text}.",
        "{person} and {person} {text}.",
    ),
    *(
        "According to {person}, {text}.",
        "{person} was born in {place}.",
        "Thanks to {person} for {text}.",
    ),
    *(
        "{Opener} {role} {given} {deed} {text}.",
        "{Text} {encounter} {given} on {date}.",
        "{person} {past} {text}.",
    ),
    *(
        "{Text} to {person}.",
        "{Text} with {person}, {text}.",
        "{Text} by {person} on {date}.",
        "{person} is {text}.",
    ),
    *(
        "{Opener} {role} {person} {text}.",
        "{Text}, {person}, {text}.",
        "{Word} {person} {text}.",
        "{Text} {person}.",
    ),
    *[
        "{Text} {person} {text}.",
        "{person} {text}.",
        "{Text} {opener} {person} {opener} {text}.",
    ]
    * 2,
    *(
        "{person} {word} a {text}.",
        "{person} {past} the {text}.",
        "{Text} from {person} {past} {text}.",
    ),
)
NON_PERSON_TEMPLATES = (
    *(
        "{Text} in {place}.",
        "{Text} from {place} to {place}.",
        "{place} is {text}.",
        "{Text} {body} {text}.",
    ),
    *(
        "The {body} {deed} {text}.",
        "{body} {past} {text} on {date}.",
        "{heading}\n",
        "{Text} {heading}, {text}.",
    ),
    *(
        "{Text} the {term} {term} {text}.",
        "{Text} in {term} {term}, {place}.",
        "{Text} {term} {text}.",
    ),
    *(
        "{Opener} {term} {text}.",
        "{Text} {term} {Word} {text}.",
        "{Word} {term} {text}.",
        "{term}, {term} and {term}.",
    ),
    *(
        "{heading}: {heading}\n",
        "{Opener} {place} {text}.",
        "{Text} {Word} {letter}. {Text}.",
        "{date} {date}\n",
    ),
    *(
        "{date} {date} {date} {date} {date}\n",
        "{heading} {heading} {opener} {heading}\n",
    ),
    *(
        "{term} {text}.",
        "{Text} at {namesake}.",
        "{Text} {letter}.{letter}.{letter}. {text}.",
    ),
)
SECRET_TEMPLATES = (
    *(
        "password={secret}",
        "password: {secret}",
        "the password is {secret}",
        'password = "{secret}"',
        "{key}",
        "{key}",
    ),
    *(
        'token = "{secret}"',
        "token: {secret}",
        "secret={secret}",
        "api_key={secret}",
        'api_key = "{secret}"',
    ),
    "Bearer {secret}",
)
ID_NUMBER_TEMPLATES = (
    "account number {number}",
    "account no. {number}",
    "passport number: {number}",
    "SSN: {number}",
    "{serial}",
)

# Hard negatives: the same context words, with no PII following them.
NEGATIVE_TEMPLATES = (
    *(
        "my name is not",
        "please contact the",
        "written by a",
        "signed by all",
        "dear to",
        "the name of",
        "Regards.",
    ),
    *(
        "the password is not",
        "a token of",
        "the secret to",
        "account of",
        "number of",
        "no.",
        'a "word"',
    ),
    *(
        "Dear {Word},",
        "password = {Word}",
        "token: {Word}",
        "name: {Word}",
        "name = {term}",
        "the {office} of {place}",
    ),
    *(
        "{office} {text}",
        '{word} "{code}"',
        '{word} = "{code}"',
        "{word}={code}",
        "{word}: {code}",
    ),
    *("[A-Za-z]+", "{letter} - {Word}", "{letter}-{Word}", "Dear {Role},"),
)

# Documented access key prefixes, which identify a secret without any surrounding context.
KEY_PREFIXES = ("AKIA", "ghp_", "AIza")

_SLOT_KINDS = {
    **dict.fromkeys(("person", "known_person", "given", "surname", "anyone"), "name"),
    **dict.fromkeys(("secret", "key"), "secret"),
    **dict.fromkeys(("number", "serial"), "number"),
}
_SYLLABLES = [
    onset + rime
    for onset in ("", "th", *"bdfghklmnprstw")
    for rime in "a e i o u an er in on es".split()
]
_PLAIN_WORDS = re.compile("(?<= )[a-z]+(?: [a-z]+){3,6}(?= )")

# A text segment and its PII label, or None if it is not PII.
_Part = tuple[str, str | None]


class _TextSources:
    """Sampling pools built from natural text: lines, lowercase word sequences, and both common and rare words."""

    def __init__(self):
        pages = load_library_pages(is_held_out=False)
        counts = count_lower_case_words(pages)
        self.lines = [
            line
            for page in pages
            for line in page.split("\n")
            if line != line.lower() and len(line) < 120
        ]
        self.runs = [run for page in pages for run in _PLAIN_WORDS.findall(page)]
        self.ordinary = [
            word for word, count in counts.items() if count > 1 or len(word) > 6
        ] + words.EVERYDAY_WORDS
        self.past = [word for word in self.ordinary if word.endswith("ed")]
        self.vocabulary = [*counts, *words.EVERYDAY_WORDS]


_get_text_sources = cache(_TextSources)


def build_standard_lexicon(
    given_names: Sequence[str] = words.GIVEN_NAMES,
    family_names: Sequence[str] = words.FAMILY_NAMES,
) -> Lexicon:
    """Build a lexicon from the word lists, using lowercase words from natural text as the ordinary vocabulary."""
    places = [
        word
        for place in words.PLACES
        for word in place.split()
        if word.lower() not in _get_text_sources().ordinary
    ]
    context_lists = (
        words.SHORT_TITLES,
        words.TITLES,
        words.ROLES,
        words.PERSON_VERBS,
        words.INTERACTION_VERBS,
        words.FUNCTION_WORDS,
    )
    entity_lists = (places, words.ENTITY_NOUNS, words.CALENDAR_WORDS)
    return Lexicon.of(
        _get_text_sources().ordinary,
        *context_lists,
        *entity_lists,
        given_names,
        family_names,
    )


class _TemplateFiller:
    """Fills template slots with random values."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.sources = _get_text_sources()
        choice = self.random.choice
        random_string = self.characters
        self.slots = {
            "title": lambda: choice(
                (
                    choice(words.SHORT_TITLES) + choice((".", ".", "")),
                    choice(words.TITLES),
                )
            ),
            "office": lambda: choice(words.TITLES),
            "role": lambda: choice(words.ROLES),
            "deed": lambda: choice(words.PERSON_VERBS),
            "encounter": lambda: choice(words.INTERACTION_VERBS),
            "past": lambda: choice(self.sources.past),
            "opener": lambda: choice(words.FUNCTION_WORDS),
            "word": lambda: choice(self.sources.vocabulary),
            "text": lambda: choice(self.sources.runs),
            "letter": lambda: choice(ascii_uppercase),
            "date": lambda: choice(words.CALENDAR_WORDS),
            "place": lambda: choice(
                (choice(words.PLACES), choice(words.PLACES), self.term())
            ),
            "body": lambda: f"{choice((self.heading(), choice(words.PLACES), self.term()))} {choice(words.ENTITY_NOUNS)}",
            "namesake": lambda: f"{choice(words.GIVEN_NAMES + words.FAMILY_NAMES)} {choice(words.ENTITY_NOUNS)}",
            "code": lambda: self.code(4, 6, 10, 32),
            "heading": self.heading,
            "term": self.term,
            "person": self.person,
            "known_person": lambda: f"{choice(words.GIVEN_NAMES)} {choice(words.FAMILY_NAMES)}",
            "given": lambda: choice(words.GIVEN_NAMES),
            "surname": lambda: choice(
                (*[self.surname()] * 7, choice(self.sources.ordinary).title())
            ),
            "anyone": lambda: choice(
                (self.person(), self.surname(), choice(words.GIVEN_NAMES))
            ),
            "secret": lambda: self.code(6, 10, 18, 32, 40),
            "key": lambda: choice(KEY_PREFIXES)
            + random_string(ascii_uppercase + choice(("", digits, digits * 2)), 16, 36),
            "number": lambda: choice(
                (
                    "-".join(random_string(digits, n) for n in (3, 2, 4)),
                    random_string(digits, 7, 9, 11),
                )
            ),
            "serial": lambda: random_string(digits, 12, 16, 19),
        }

    def characters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.random.choices(alphabet, k=self.random.choice(lengths)))

    def code(self, *lengths: int) -> str:
        alphabet = self.random.choice((hexdigits[:16], ascii_letters + digits))
        return self.characters(alphabet, *lengths)[1:] + self.random.choice(digits)

    def invented(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))

    def spliced(self, names: Sequence[str]) -> str:
        first, second = self.random.sample(names, 2)
        return (
            (first[: len(first) // 2 + 1] + second[len(second) // 3 :])
            .replace("'", "")
            .title()
        )

    def term(self) -> str:
        return self.random.choice(
            (self.invented().title(), self.spliced(self.sources.ordinary))
        )

    def heading(self) -> str:
        return " ".join(
            self.random.choices(self.sources.vocabulary, k=self.random.randint(1, 3))
        ).title()

    def surname(self) -> str:
        known = self.random.choice(words.FAMILY_NAMES)
        synthetic = self.spliced(words.FAMILY_NAMES)
        variants = (
            known,
            synthetic,
            self.term(),
            f"{synthetic}-{known}",
            f"O'{synthetic}",
            f"Mc{synthetic}",
        )
        return self.random.choices(variants, (7, 10, 7, 1, 1, 1))[0]

    def person(self) -> str:
        choice = self.random.choice
        known = self.random.choice(words.GIVEN_NAMES)
        synthetic = choice((*[self.spliced(words.GIVEN_NAMES)] * 2, self.term()))
        initial = choice(ascii_uppercase) + "."
        if self.random.random() < 0.07:
            return f"{known} {choice((choice(self.sources.ordinary).title(), choice(words.GIVEN_NAMES)))}"
        first_name = self.random.choices(
            (known, synthetic, f"{known}-{synthetic}", f"{initial} {choice('JKR')}."),
            (16, 24, 1, 1),
        )[0]
        middle_name = choice(
            (
                initial,
                initial,
                choice(words.GIVEN_NAMES),
                synthetic,
                "van",
                "de",
                "von",
                "van der",
                "da",
            )
        )
        return " ".join(
            [first_name, *[middle_name] * (self.random.random() < 0.15), self.surname()]
        )

    def fill(self, templates: Sequence[str]) -> list[_Part]:
        """Fill a randomly chosen template. A capitalized slot name produces a capitalized value."""
        parts = []
        for index, segment in enumerate(
            re.split("[{}]", self.random.choice(templates))
        ):
            value = self.slots[segment.lower()]() if index % 2 else segment
            should_capitalize = index % 2 and segment.istitle()
            parts.append(
                (
                    value.capitalize() if should_capitalize else value,
                    _SLOT_KINDS.get(segment) if index % 2 else None,
                )
            )
        return parts

    def gibberish(self) -> str:
        """Generate a sentence of pseudo-words, whose first word is occasionally a real name."""
        choice = self.random.choice
        first = (
            choice(words.GIVEN_NAMES + words.FAMILY_NAMES)
            if self.random.random() < 0.2
            else self.invented().title()
        )
        if self.random.random() < 0.08:
            first = f"{choice((self.invented().title(), choice(ascii_uppercase) + '.'))} {self.invented().title()}"
        fillers = [
            self.invented(),
            self.invented(),
            self.invented(),
            choice(words.FUNCTION_WORDS),
            "the",
            choice(NAME_PARTICLES),
        ]
        sentence = " ".join(
            [first, *self.random.sample(fillers, choice(range(5)))]
        ) + choice((".", ".", ".\n", ",", "!"))
        return sentence.upper() if self.random.random() < 0.1 else sentence

    def decoy(self) -> str:
        """Generate a hard negative: a value that resembles PII but is not."""
        digit_groups = self.random.choice(".-").join(
            self.characters(digits, 1, 2, 4, 6) for _ in range(3)
        )
        decimal = (
            f"{self.characters(digits, 1, 2)}.{self.characters(digits, 6, 13, 16)}"
        )
        uuid = "-".join(
            self.characters(digits * 3 + "abcdef", length)
            for length in (8, 4, 4, 4, 12)
        )
        repeated_term = " ".join([self.term()] * 2)
        return self.random.choice(
            (
                digit_groups,
                digit_groups[:4],
                decimal,
                uuid,
                self.slots["code"](),
                repeated_term,
            )
        )

    def mentions(self, word: str, label: str | None) -> Iterator[list[_Part]]:
        """Yield mentions of `word` without context cues, whose label can only be inferred from another mention."""
        variants = (word, word.upper(), word + "s") if word.isalpha() else [word] * 3
        for variant in self.random.choices(
            variants, (8, 1, 2), k=self.random.randint(0, 9)
        ):
            prefix = self.fill(("", "{Text} ", "{Text} the ", "{Text}, and "))
            yield [
                *prefix,
                (variant, label),
                *self.fill((" {text}.", ".", " in {place}.", f" {self.invented()}.")),
            ]

    def phrases(self) -> Iterator[list[_Part]]:
        """Yield the labeled phrases that make up one example."""
        surname = self.surname()
        yield [
            *self.fill(("{title} ", "{Text} {title} ")),
            (surname, "name"),
            *self.fill((" {text}.", ".")),
        ]
        yield from self.mentions(surname, "name")
        yield from self.mentions(
            self.random.choice((self.term(), self.spliced(words.FAMILY_NAMES))), None
        )
        yield from map(self.fill, [PERSON_TEMPLATES] * 5 + [NON_PERSON_TEMPLATES] * 3)
        for templates in (
            NAME_CONTEXT_TEMPLATES,
            NEGATIVE_TEMPLATES,
            SECRET_TEMPLATES,
            self.random.choice((ID_NUMBER_TEMPLATES, ["{known_person}"])),
        ):
            parts = self.fill(templates)
            prefix, suffix = (
                self.random.choice(("", self.invented(), "{text}")) for _ in range(2)
            )
            yield [
                *self.fill([f"{prefix} "]),
                *parts,
                *self.fill([f" {suffix}.".replace(" .", ".")]),
            ]
            if templates is SECRET_TEMPLATES and self.random.random() < 0.1:
                yield from self.mentions(*parts[1])
                yield from self.mentions(self.slots["code"](), None)
        yield [(" ".join(self.gibberish() for _ in range(8)), None)]
        yield [(f"{self.decoy()} {self.invented()}.", None)]
        yield [
            ("\n".join(["", *self.random.choices(self.sources.lines, k=10), ""]), None)
        ]


def generate_annotated_examples(
    num_examples: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with labeled spans for their names, secrets and ID numbers."""
    filler = _TemplateFiller(seed)
    for _ in range(num_examples):
        phrases, text, spans = list(filler.phrases()), "", []
        filler.random.shuffle(phrases)
        for segment, label in (
            part for phrase in phrases for part in (*phrase, (" ", None))
        ):
            if label:
                spans.append(Span(label, len(text), len(text) + len(segment)))
            text += segment
        yield text, spans
