"""Small tables for the tests of the corpus operators. All texts are made up."""

import random

WORDS = "sun rain hill stone river cloud leaf root bird song wind snow light night road field".split()
#: Nulls, white space alone, marks, other scripts, contractions, a special token's text, one long word.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b", "it's they're I'll 'tis x'y", "two  spaces\tand\ttabs \n end ", "ÄÖ é中文 12½ !?", "café J̌",
             "<|endoftext|> here", "x" * 5000, "one two three four", "one two three four five", "　wide gap", "!!'s a''s"]


def sentence(rng: random.Random, words: int) -> list[str]:
    return [f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(words)]


def near_copies(seed: int = 5) -> list[tuple[int, str | None]]:
    """Families of edited copies, unrelated texts that share a long passage, exact copies and odd texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [*ODD_TEXTS, *ODD_TEXTS[::-1]]
    for words in (8, 20, 45, 80, 200, 700):
        base = sentence(rng, words)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = sentence(rng, rng.randrange(1, 3))
            texts.append(" ".join(copy))
    passage = sentence(rng, 60)
    texts += [" ".join(passage + sentence(rng, more)) for more in (0, 2, 5, 8, 11, 12, 13, 14, 15, 16, 20, 30, 60)]
    rng.shuffle(texts)
    return [(1000 + 3 * i, text) for i, text in enumerate(texts)]
