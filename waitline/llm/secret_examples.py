"""Synthetic training examples for the secret tagger, for corpora without hand-labelled secrets.

Random strings in common credential formats are embedded in prose, config and code, alongside
non-secret hard negatives. All values are generated from a seed; none is a real credential.
"""

import string
import uuid
from collections.abc import Callable, Sequence
from random import Random
from typing import NamedTuple


class TrainingExample(NamedTuple):
    """A text with the code-point spans of its secrets and an optional file name."""

    text: str
    spans: Sequence[tuple[int, int]]
    file_name: str | None = None


_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_HEX_DIGITS = "0123456789abcdef"

_SECRET_NAMES = """password passwd pwd pass passphrase secret token api_key apiKey access_key private_key auth
    client_secret credential DB_PASS SECRET_KEY AUTH_TOKEN signing_key""".split()
_NON_SECRET_NAMES = """name user host port version id title path timeout colour commit email region retries LOG_LEVEL
    request_id maxItems""".split()
_CONFIG_TEMPLATES = [
    "{name}={value}",
    '{name} = "{value}"',
    "{name}: {value}",
    '"{name}": "{value}",',
    "--{name} {value}",
]
_SECRET_TEMPLATES = [
    "the password is {value}",
    "my passphrase is {value}",
    "use the key {value}",
    "log in with password {value}",
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@{word}.example.com/{word}",
    "https://{word}:{value}@example.org",
]
_NON_SECRET_TEMPLATES = [
    "the password is {word}",
    "a secret {word}",
    "the key {word} of a token {word}",
    "order {value}",
    "see {value}",
    "Content-Type: text/{word}",
    "https://{word}.example.com:8080/{word}/{value}",
    "password = os.environ[NAME]",
    "token: ${{TOKEN}}",
    "{value}",
    "{value}",
    "{value}",
]
_FILE_EXTENSIONS = {
    "prose": [None, None, "txt", "md", "html"],
    "settings": [None, "env", "yaml", "json", "py", "sh"],
}
_FILLER_WORDS = "the of and to in is that for with on this we use our from please new file here".split()


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> list[TrainingExample]:
    """Generate ``count`` examples, sampling their prose from the given non-secret corpus words."""
    rng = Random(seed)
    return [
        _ExampleGenerator(rng, words or _FILLER_WORDS).example() for _ in range(count)
    ]


class _ExampleGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self._random, self._words = rng, words
        self._text, self._spans = "", []

    def example(self) -> TrainingExample:
        choice = self._random.choice
        if self._random.random() < 0.04:
            return self._key_file()
        kind = choice(["prose", "prose", "settings"])
        for _ in range(self._random.randint(1, 3) if kind == "prose" else 4):
            self._text += self._prose() if kind == "prose" else ""
            self._statement(
                as_setting=kind == "settings" or self._random.random() < 0.35
            )
            self._text += (
                choice([" ", " ", " ", "\n", ". ", ", ", "!! ", "### "])
                if kind == "prose"
                else "\n"
            )
        self._text = (self._text + (self._prose() if kind == "prose" else "")).rstrip()
        extension = choice(_FILE_EXTENSIONS[kind])
        return TrainingExample(
            self._text, self._spans, extension and f"example.{extension}"
        )

    def _statement(self, as_setting: bool) -> None:
        choice = self._random.choice
        is_secret = self._random.random() < 0.4
        if not is_secret:
            template = choice(
                _CONFIG_TEMPLATES if as_setting else _NON_SECRET_TEMPLATES
            )
            value = self._look_alike()
        elif as_setting or self._random.random() < 0.5:
            template = choice(_CONFIG_TEMPLATES if as_setting else _SECRET_TEMPLATES)
            value = choice([self._password, self._key])()
        else:
            template, value = "{value}", self._key()
        fields = {
            "name": choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES),
            "word": self._word(),
        }
        prefix, has_value, suffix = template.partition("{value}")
        self._text += prefix.format(**fields)
        self._write(value if has_value else "", is_secret)
        self._text += suffix.format(**fields)

    def _key_file(self) -> TrainingExample:
        self._text = f"{self._prose()}\n-----BEGIN PRIVATE KEY-----\n"
        self._write(
            "\n".join(self._drawn(_ALPHANUMERIC + "+/", 64, 64) for _ in range(3)),
            is_secret=True,
        )
        return TrainingExample(
            f"{self._text}\n-----END PRIVATE KEY-----",
            self._spans,
            self._random.choice([None, "id.pem"]),
        )

    def _write(self, value: str, is_secret: bool) -> None:
        if is_secret:
            self._spans.append((len(self._text), len(self._text) + len(value)))
        self._text += value

    def _key(self) -> str:
        """Generate a credential that is detectable from its format alone."""
        random_string = self._drawn
        return self._one_of(
            lambda: f"AKIA{random_string(_UPPERCASE_ALPHANUMERIC, 16, 16)}",
            lambda: f"ghp_{random_string(_ALPHANUMERIC, 36, 36)}",
            lambda: f"sk-{random_string(_ALPHANUMERIC, 24, 48)}",
            lambda: f"sk_live_{random_string(_ALPHANUMERIC, 24, 24)}",
            lambda: f"xoxb-{random_string(string.digits, 11, 12)}-{random_string(_ALPHANUMERIC, 24, 24)}",
            lambda: "eyJ"
            + ".".join(random_string(_ALPHANUMERIC, 20, 60) for _ in range(3)),
            lambda: random_string(_ALPHANUMERIC + "+/", 40, 43)
            + self._random.choice(["", "=", "=="]),
            lambda: random_string(_ALPHANUMERIC, 24, 48),
            lambda: random_string(_HEX_DIGITS, 32, 64),
        )

    def _password(self) -> str:
        """Generate a credential that is detectable only from its context."""
        random_string = self._drawn
        return self._one_of(
            lambda: random_string(_ALPHANUMERIC, 8, 20),
            lambda: random_string(_HEX_DIGITS, 12, 22),
            lambda: random_string(_HEX_DIGITS.upper(), 16, 40),
            lambda: f"{self._word()}{random_string(string.digits, 1, 4)}",
            lambda: f"{random_string(_ALPHANUMERIC, 4, 8)}{random_string('!#$%&*', 1, 1)}{random_string(_ALPHANUMERIC, 3, 8)}",
        )

    def _look_alike(self) -> str:
        random_string = self._drawn
        random_word = self._word
        randrange = self._random.randrange
        return self._one_of(
            random_word,
            lambda: " ".join([random_word()[: randrange(1, 9)]] * randrange(2, 9)),
            lambda: random_word().upper() + self._random.choice(["", "!!"]),
            lambda: random_word() + random_word().title() + random_word().title(),
            lambda: random_word() + random_string("#$%&*|-=", 1, 1) * 3,
            lambda: random_string(string.digits, 1, 16),
            lambda: random_string(string.digits, 13, 19),
            lambda: random_string(_HEX_DIGITS, 6, 8),
            lambda: f"{random_word()}{randrange(300)}",
            lambda: f"v{randrange(20)}.{randrange(20)}.{randrange(20)}",
            lambda: f"{randrange(1990, 2030)}-{randrange(1, 13):02}-{randrange(1, 29):02}",
            lambda: ".".join(str(randrange(256)) for _ in range(4)),
            lambda: f"+1 ({randrange(1000):03}) 555-{randrange(10000):04}",
            lambda: f"{random_word()}.{randrange(100)}@{random_word()}{randrange(10)}.example.com",
            lambda: f"/{random_word()}/{random_word()}_{random_word()}.txt",
            lambda: str(uuid.UUID(int=self._random.getrandbits(128))),
        )

    def _one_of(self, *factories: Callable[[], str]) -> str:
        return self._random.choice(factories)()

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _word(self) -> str:
        return (
            self._random.choice(self._words).strip(string.punctuation).lower() or "word"
        )

    def _prose(self) -> str:
        source_words = _FILLER_WORDS if self._random.random() < 0.2 else self._words
        start = self._random.randrange(len(source_words))
        return "".join(
            f"{word} "
            for word in source_words[start : start + self._random.randint(0, 8)]
        )
