"""An always-available corpus of English and source code, read from the top-level modules of Python's standard library."""

import re
import sysconfig
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from zlib import crc32

from loanloom.llm.pii_words import GIVEN_NAMES

LINES_PER_PAGE = 100

# One in this many modules is held out from training and used for calibration.
HELD_OUT_ONE_IN = 4

# Matches lines that credit or cite people. Module headers often do the same, so they are skipped too.
_ATTRIBUTION_PATTERN = re.compile(
    r"(?i:author|copyright|thanks|courtesy|et al)|\b(?:by|due to) [A-Z]|\b[A-Z]\. [A-Z]|\w@\w"
)
_CAPITALIZED_PAIR_START = re.compile("[A-Z][a-z]+(?= [A-Z][a-z])")
_FIRST_DEFINITION = re.compile("^(?=class |def )", re.MULTILINE)
_LOWER_CASE_WORD = re.compile(r"(?<= )[a-z]{2,}(?=[,.]?\s)")


def load_library_pages(is_held_out: bool) -> list[str]:
    """Load pages of code, comments and documentation, filtered to contain almost no personal names."""
    pages = []
    for path in sorted(Path(sysconfig.get_path("stdlib")).glob("*.py")):
        if (crc32(path.name.encode()) % HELD_OUT_ONE_IN == 0) == is_held_out:
            body = "".join(
                _FIRST_DEFINITION.split(path.read_text("utf-8", "replace"), maxsplit=1)[
                    1:
                ]
            )
            lines = [
                line.strip()
                for line in body.splitlines()
                if line.islower() or not _ATTRIBUTION_PATTERN.search(line)
            ]
            pages += [
                "\n".join(lines[start : start + LINES_PER_PAGE])
                for start in range(0, len(lines), LINES_PER_PAGE)
            ]
    if not pages:
        raise FileNotFoundError("this Python lacks the sources of its standard library")
    return [
        page
        for page in pages
        if set(GIVEN_NAMES).isdisjoint(_CAPITALIZED_PAIR_START.findall(page))
    ]


def count_lower_case_words(pages: Iterable[str]) -> Counter:
    """Return the document frequency of each space-delimited lowercase word across the pages."""
    return Counter(
        word for page in pages for word in sorted(set(_LOWER_CASE_WORD.findall(page)))
    )
