"""Pairwise token validation for byte-pair encoding (BPE).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged when re-encoded on
its own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This lets an automaton tokenize from left
to right instead of applying merges across a whole word.
"""

import math
from collections.abc import Callable


def is_valid_token_pair(
    left: str, right: str, rank: Callable[[str, str], float]
) -> bool:
    """Return whether ``left + right`` encodes to exactly these tokens. ``left`` is empty at the start of a text.

    Merges are applied lowest ``rank`` first, with ties going to the leftmost. Pairs that never merge have infinite rank.
    """
    parts, boundary = list(left + right), len(left)
    ranks = list(map(rank, parts, parts[1:]))
    while ranks and (min_rank := min(ranks)) < math.inf:
        i = ranks.index(min_rank)
        if i + 1 == boundary:
            return False
        boundary -= i < boundary
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        if i > 0:
            ranks[i - 1] = rank(parts[i - 1], parts[i])
        if i < len(ranks):
            ranks[i] = rank(parts[i], parts[i + 1])
    return len(parts) == 1 + bool(left)
