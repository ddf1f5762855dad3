"""Synthetic labelled findings to bootstrap the secret model for a corpus with no labelled alerts yet.

All values are randomly generated: credentials in their issuers' published formats, and the false positives
typical of pattern-based scanners. Their context is sampled from the vocabulary of the corpus to be scanned.
"""

import string
import uuid
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.secret_scan import (
    BENIGN_KEYWORDS,
    LABELLED_FINDING_SCHEMA,
    SECRET_KEYWORDS,
    SecretModel,
    fit_secret_model,
    get_frequent_words,
)
from shoplake.session import create_literal_df

# Words commonly used in source code identifiers.
CODE_WORDS = tuple(
    "access account application buffer client config connection context current data default environ factory file "
    "get handler here index input list manager message none public read request required response server service "
    "session set source string system user value".split()
)

_HEX = string.digits + "abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
# Published token formats: the prefix, then the alphabet and length of the random part.
_SECRET_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 50),
    ("eyJ", _BASE62 + "._", 140),
)
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "{}='|'",
    "export {}=|",
    "{} = |",
)
_PATHS = (
    "",
    "",
    "",
    "src/main.py",
    ".env",
    "config/app.yaml",
    "tests/test_client.py",
    "docs/setup.md",
    "yarn.lock",
)


def fit_starter_model(docs: DataFrame, text: str = "text") -> SecretModel:
    """Fit a model on synthetic findings built from the most frequent words in ``docs``."""
    words = [*get_frequent_words(docs, text), *CODE_WORDS, *sorted(SECRET_KEYWORDS)]
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession, words), words
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings, 40% of them secrets. The result can be unioned with real findings."""
    generator = _FindingGenerator(words, seed)
    return create_literal_df(
        spark,
        (generator.finding(i % 5 < 2) for i in range(count)),
        LABELLED_FINDING_SCHEMA,
    )


class _FindingGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words, self._random = words, Random(seed)

    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        template, candidate = self._secret() if is_secret else self._look_alike()
        before, after = template.split("|")
        separator = self._random.choice("  \n")
        before = self._joined(" ", 0, 8) + separator + before
        after = after + separator + self._joined(" ", 0, 8)
        return (
            before,
            candidate,
            after,
            self._random.choice(_PATHS[: -1 if is_secret else None]),
            is_secret,
        )

    def _secret(self) -> tuple[str, str]:
        choice = self._random.choice
        prefix, alphabet, length = choice(_SECRET_FORMATS)
        token = prefix + self._noise(alphabet, length)
        secret_context = self._assignment(SECRET_KEYWORDS)
        private_key = f"-----BEGIN PRIVATE KEY-----\n{self._noise(_BASE64, 64, 400)}\n-----END PRIVATE KEY-----"
        password = (
            self._joined("", 1, 2).title()
            + self._noise(string.digits, 1, 4)
            + choice(["", "!", "#"])
        )
        return choice(
            [
                ("|", token),
                (
                    choice(["|", secret_context, self._assignment(BENIGN_KEYWORDS)]),
                    token,
                ),
                (secret_context, self._noise(_HEX, 10, 24)),
                (secret_context, self._noise(_HEX, choice([32, 40, 64]))),
                (
                    secret_context,
                    self._noise(choice([_BASE62, _BASE64, _BASE62 + "!#*?"]), 8, 48),
                ),
                (secret_context, password),
                (
                    choice(["Authorization: Bearer |", "the token is |", "secret |"]),
                    self._noise(_BASE62, 24, 60),
                ),
                (
                    "postgres://admin:|@db.example.com/shop",
                    choice([password, self._noise(_BASE62, 8, 20)]),
                ),
                ("|", private_key),
            ]
        )

    def _look_alike(self) -> tuple[str, str]:
        choice = self._random.choice
        secret_context = self._assignment(SECRET_KEYWORDS)
        benign_context = choice(
            [
                "|",
                choice(sorted(BENIGN_KEYWORDS)) + " |",
                self._assignment(BENIGN_KEYWORDS),
            ]
        )
        parts = self._random.sample(CODE_WORDS, self._random.randint(2, 4))
        prefix, _, length = choice(_SECRET_FORMATS)
        placeholders = (
            "your_api_key_here",
            "changeme",
            "[REDACTED]",
            "x" * length,
            "*" * 8,
        )
        placeholders += (f"<{parts[0]}>", f"${{{parts[0]}}}")
        url = f"{self._joined('.', 1, 2)}{self._noise(string.digits, 0, 2)}.org/{self._joined('/', 0, 3)}"
        return choice(
            [
                ("|", choice([str, str.capitalize])(self._joined("", 2, 4))),
                (
                    choice(["|", "note: |", "|@example.com"]),
                    self._joined(choice(["", "-", "_", ".", "/"]), 1, 4),
                ),
                (benign_context, url),
                (benign_context, self._noise(_HEX, choice([16, 32, 40, 64]))),
                (benign_context, str(uuid.UUID(int=self._random.getrandbits(128)))),
                (
                    benign_context,
                    self._noise(string.digits + choice(["", "", "-", "."]), 6, 22),
                ),
                (
                    choice([benign_context, secret_context]),
                    choice(
                        [
                            "_".join(parts),
                            "_".join(parts).upper(),
                            ".".join(parts) + "()",
                        ]
                    ),
                ),
                (
                    choice([benign_context, secret_context]),
                    choice([parts[0], parts[0] + "".join(map(str.title, parts[1:]))]),
                ),
                (secret_context, choice(placeholders)),
                (
                    choice(["|", secret_context]),
                    prefix + choice(["X" * length, "0" * length, "EXAMPLE" * 3]),
                ),
                (
                    choice(["data:image/png;base64,|", 'integrity="|"']),
                    self._noise(_BASE64, 40, 200),
                ),
            ]
        )

    def _assignment(self, keywords: frozenset[str]) -> str:
        choice = self._random.choice
        name = choice(["", choice(CODE_WORDS) + "_"]) + choice(sorted(keywords))
        return choice(_ASSIGNMENT_TEMPLATES).format(choice([name, name, name.upper()]))

    def _noise(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length or min_length)
            )
        )

    def _joined(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )
