"""Which trigrams a text must contain for a regular expression to match.

The answer is a conjunction of clauses, each a choice of trigram sets: a text can only match if,
for every clause, it contains all trigrams of at least one set. Letters are taken in lower case.
"""

from __future__ import annotations

from itertools import product
from re import _constants as K
from re import _parser

MOST_STRINGS = 64


def _strings(item) -> list[str] | None:
    """All texts that an element of a parsed expression can match, if they are few; else None."""
    kind, value = item
    if kind is K.LITERAL:
        return [chr(value).lower()]
    if kind is K.SUBPATTERN:
        return _sequence(value[-1])
    if kind is K.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else sorted({s for branch in found for s in branch})
    if kind is K.MAX_REPEAT and value[:2] == (0, 1):
        found = _sequence(value[2])
        return None if found is None else ["", *found]
    return None


def _sequence(items) -> list[str] | None:
    found = [""]
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = ["".join(pair) for pair in product(found, more)]
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Clauses of trigram sets for ``pattern``; empty if no trigram is mandatory."""
    runs, clauses = [""], []

    def close():
        if all(len(s) >= 3 for s in runs):
            clauses.append(sorted({tuple(sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in runs}))

    for item in _parser.parse(pattern):
        more = _strings(item)
        if more is not None and len(runs) * len(more) <= MOST_STRINGS:
            runs = ["".join(pair) for pair in product(runs, more)]
            continue
        close()
        runs = [""] if more is None else more
    close()
    return [[list(trigrams) for trigrams in clause] for clause in clauses]
