"""Synthetic labelled findings to bootstrap a secret scanner until reviewed ones are available.

All values come from templates and a seeded random generator; none is a real credential.
"""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.frames import create_small_df
from chartlake.llm.secret_candidates import find_candidates

_HEX = string.digits + "abcdef"
_BASE36 = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# API key formats of well-known services, as (prefix, alphabet, length).
_SERVICE_KEY_FORMATS = [
    ("AKIA", _BASE36, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("github_pat_", _BASE62, 82),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _BASE62, 36),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("xoxb-", _BASE62, 50),
]
_CREDENTIAL_NAMES = (
    "access_key api_key apiKey auth client_secret password secret token".split()
)
_NON_CREDENTIAL_NAMES = (
    "build checksum commit digest etag hash id integrity md5 revision sha256 uuid"
).split()
_ASSIGNMENT_TEMPLATES = ['{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "{} = '{}'"]
_PRODUCTION_PATHS = [
    None,
    "crawl",
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "src/app.py",
]
_SAMPLE_PATHS = [
    "README.md",
    "docs/setup.md",
    "examples/demo.py",
    "tests/test_login.py",
]

_SCHEMA = "kind string, value string, before string, after string, path string, is_secret boolean"


def generate_synthetic_findings(
    spark: SparkSession, words: Iterable[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate about `count` findings, half of them secrets, in lines of random `words`."""
    generator = _FindingGenerator(sorted(words), seed)
    rows = []
    for i in range(count):
        is_secret = i % 2 == 0
        snippet, path = generator.secret() if is_secret else generator.look_alike()
        rows += [
            (
                finding["kind"],
                finding["value"],
                finding["before"],
                finding["after"],
                path,
                is_secret,
            )
            for finding in find_candidates(generator.line_around(snippet))
        ]
    return create_small_df(spark, rows, StructType.fromDDL(_SCHEMA))


class _FindingGenerator:
    def __init__(self, words: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = words
        self._pick, self._between = self._random.choice, self._random.randint

    def secret(self) -> tuple[str, str | None]:
        """Return a snippet containing a credential, and its file path."""
        if self._random.random() < 0.1:
            return self._named(_CREDENTIAL_NAMES, self._weak_password()), self._pick(
                _PRODUCTION_PATHS
            )
        make_snippet = self._pick(
            [
                *[self._service_key] * 3,
                *[lambda: self._named(_CREDENTIAL_NAMES, self._random_value())] * 4,
                lambda: self._named(
                    _CREDENTIAL_NAMES + _NON_CREDENTIAL_NAMES, self._service_key()
                ),
                lambda: self._named(
                    _CREDENTIAL_NAMES, self._chars(_BASE62 + "!#$%", 8, 20)
                ),
                lambda: f"Authorization: Bearer {self._pick([self._random_value, self._signed])()}",
                lambda: self._url(self._chars(_BASE62, 8, 24)),
                lambda: self._pick([self._private_key, self._signed])(),
            ]
        )
        return make_snippet(), self._pick(_PRODUCTION_PATHS + _SAMPLE_PATHS)

    def look_alike(self) -> tuple[str, str | None]:
        """Return a snippet that is a false positive for credential patterns, and its file path."""
        if self._random.random() < 0.1:
            return self._named(_CREDENTIAL_NAMES, self._weak_password()), self._pick(
                _SAMPLE_PATHS
            )
        make_snippet = self._pick(
            [
                *[lambda: self._named(_NON_CREDENTIAL_NAMES, self._random_value())] * 2,
                *[lambda: self._named(_CREDENTIAL_NAMES, self._placeholder())] * 3,
                lambda: self._url(self._placeholder()),
                lambda: self._chars(_HEX, *[self._pick([32, 40, 64])] * 2),
                lambda: self._chars(string.digits, 16, 24),
                lambda: "-".join(self._chars(string.digits, 2, 4) for _ in range(5)),
                lambda: "-".join(
                    self._chars(_HEX, length, length) for length in (8, 4, 4, 4, 12)
                ),
                lambda: self._phrase(3, 5).title().replace(" ", ""),
                self._numbered_name,
                lambda: f"https://example.org/{self._phrase(1, 1)}/{self._chars(_BASE62, 11, 30)}",
                lambda: f"data:image/png;base64,{self._chars(_BASE64, 80, 600)}",
                self._blanked_key,
            ]
        )
        return make_snippet(), self._pick(_PRODUCTION_PATHS + _SAMPLE_PATHS)

    def line_around(self, snippet: str) -> str:
        line = f"{self._phrase(0, 6)} {snippet} {self._phrase(0, 6)}".strip()
        return line.upper() if self._random.random() < 0.05 and "=" in snippet else line

    def _chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._between(min_length, max_length))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._between(min_words, max_words))
        )

    def _numbered_name(self) -> str:
        separator = self._pick(["", "-", "_", "/"])
        return f"{self._phrase(3, 5)} {self._between(1, 2030)}".replace(" ", separator)

    def _named(self, names: list[str], value: str) -> str:
        name = self._pick([str, str, str.upper])(self._pick(names))
        return self._pick(_ASSIGNMENT_TEMPLATES).format(name, value)

    def _url(self, password: str) -> str:
        return f"postgres://{self._phrase(1, 1)}:{password}@db.example.org"

    def _random_value(self) -> str:
        length = self._pick([16, 20, 24, 32, 40, 48, 64])
        return self._chars(
            self._pick([_HEX, _HEX, _BASE36, _BASE62, _BASE64]), length, length
        )

    def _weak_password(self) -> str:
        return f"{self._phrase(1, 2).title().replace(' ', '')}{self._between(10, 9999)}"

    def _service_key(self) -> str:
        prefix, alphabet, length = self._pick(_SERVICE_KEY_FORMATS)
        if self._random.random() < 0.8:
            return prefix + self._chars(alphabet, length, length)
        # Some real keys happen to have few digits and spell a word. Oversample them so the random
        # forest has enough training examples.
        weighted_alphabet = alphabet.strip(string.digits) * 3 + alphabet
        head = self._chars(weighted_alphabet, 0, 9) + self._phrase(1, 1).upper()[:6]
        return prefix + (head + self._chars(weighted_alphabet, length, length))[:length]

    def _blanked_key(self) -> str:
        prefix, alphabet, length = self._pick(_SERVICE_KEY_FORMATS)
        example = self._chars(alphabet, length - 7, length - 7) + "EXAMPLE"
        filler = self._pick(
            ["X", "x", "0", "1234567890", string.ascii_uppercase, example]
        )
        return prefix + (filler * length)[:length]

    def _signed(self) -> str:
        return ".".join(
            prefix + self._chars(_BASE62, 20, 80) for prefix in ("eyJ", "eyJ", "")
        )

    def _private_key(self) -> str:
        label = f"{self._pick(['', 'RSA ', 'EC ', 'OPENSSH '])}PRIVATE KEY"
        body = [self._chars(_BASE64, 64, 64) for _ in range(self._between(1, 25))]
        return "\n".join([f"-----BEGIN {label}-----", *body, f"-----END {label}-----"])

    def _placeholder(self) -> str:
        name = self._pick(
            [self._pick(_CREDENTIAL_NAMES), self._phrase(1, 3).replace(" ", "_")]
        )
        templates = [
            "{}",
            "<{}>",
            "${{{}}}",
            "your_{}_here",
            "get_{}()",
            "self.{}",
            "os.environ[{}]",
        ]
        literals = [
            self._pick("x*0.") * self._between(6, 40),
            "changeme",
            "example",
            "redacted",
        ]
        formatted = self._pick(templates).format(self._pick([name, name.upper()]))
        return self._pick([formatted, formatted, self._pick(literals)])
