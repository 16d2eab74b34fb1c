"""Boilerplate heuristics based on an HTML element's tag, class, id and role.

The results are signals for the style tree to weigh, not final classifications.
"""

import re
from functools import partial

from loanloom.llm.batches import WordCache

# Weight of an element whose names clearly mark it as boilerplate. An element with no such marker has a weight of 1.
BOILERPLATE_WEIGHT = 0.1

# Weight of a chapter whose heading happens to match a boilerplate keyword. High enough to let entropy decide.
CHAPTER_WEIGHT = 0.8

# Tags that by definition are not part of the main content.
_BOILERPLATE_TAGS = frozenset("footer nav aside menu dialog".split())

# Keywords that mark a class, id or role as boilerplate, and neutral words that only describe position or layout.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_VARYING_WORDS = _ADVERT_WORDS | frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _VARYING_WORDS | frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar complementary "
    "widget related share sharing social cookie cookies consent notice alert popup modal dialog newsletter subscribe "
    "signup search".split()
)
_LAYOUT_WORDS = frozenset(
    "wrap wrapper container box bar block area section panel slot unit list item items links buttons form thread left "
    "right top bottom inner outer inline main primary secondary site page global mobile sticky body text content "
    "title post posts article articles entry story stories reader user".split()
)

_STATE_NAME = re.compile(r"\b(?:has|is|with|no|tag|category)-\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def _tokenize_names(names: str) -> list[list[str]]:
    """Split names into words, dropping numbers ("post-1234") and states ("has-sidebar"), which vary within a template."""
    return [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in _STATE_NAME.sub("", names).split()
    ]


def _max_keyword_share(names: list[list[str]], keywords: frozenset[str]) -> float:
    """Return the highest fraction of keywords among the informative words of any name, e.g. 0.5 for "binary-search"."""

    def is_informative(word: str) -> bool:
        return word in keywords or (len(word) > 2 and word not in _LAYOUT_WORDS)

    return max(
        (
            sum(map(keywords.__contains__, name))
            / (sum(map(is_informative, name)) or 1)
            for name in names
        ),
        default=0,
    )


def _compute_description(in_article: bool, element: str) -> tuple[str, str, float]:
    tag, _, names = element.partition(" ")
    tokenized_names = _tokenize_names(names)
    signature = " ".join([tag, *(word for name in tokenized_names for word in name)])
    if not in_article and (
        tag == "header" or _max_keyword_share(tokenized_names, _HEADER_WORDS) == 1
    ):
        return signature, "header", BOILERPLATE_WEIGHT
    boilerplate_score = _max_keyword_share(tokenized_names, _BOILERPLATE_WORDS) ** 2
    return (
        signature,
        tag,
        (
            0.0
            if tag in _BOILERPLATE_TAGS
            else 1 - boilerplate_score + boilerplate_score * BOILERPLATE_WEIGHT
        ),
    )


_DESCRIPTION_CACHES = [
    WordCache(partial(_compute_description, in_article)) for in_article in (False, True)
]


def describe_element(tag: str, names: str, in_article: bool) -> tuple[str, str, float]:
    """Return an element's signature (stable across pages that share a template), effective tag and weight."""
    return _DESCRIPTION_CACHES[in_article][f"{tag} {names}"]


def is_heading_anchor(element_id: str, heading: str) -> bool:
    """Return whether an id is just a slug of the heading.

    Advert and comment ids never qualify, because their content varies between pages as much as a chapter's does.
    """
    words = _NAME_WORD.findall(element_id.lower())
    return words == _NAME_WORD.findall(heading.lower()) and _VARYING_WORDS.isdisjoint(
        words
    )


def is_hidden(attributes: dict) -> bool:
    """Return whether a browser would hide the element."""
    style = (attributes.get("style") or "").lower().replace(" ", "")
    return (
        "hidden" in attributes
        or attributes.get("type") == "hidden"
        or "display:none" in style
    )


def is_advert(attributes: dict) -> bool:
    """Return whether any of the element's classes has advert keywords as its only informative words."""
    return (
        _max_keyword_share(
            _tokenize_names(attributes.get("class") or ""), _ADVERT_WORDS
        )
        == 1
    )
