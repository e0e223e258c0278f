"""Synthetic labelled findings for training the secret filter until you have reviewed findings of your own.

All values are randomly generated when the table is built. None is, or ever was, a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.secret_scan import DICTIONARY, EXAMPLE_WORDS

_SECRET_NAMES = "api_key apiKey token access_token secret client_secret SECRET_KEY auth credentials".split()
_PASSWORD_NAMES = "password passwd pwd DB_PASSWORD adminPass".split()
_DIGEST_NAMES = "commit sha256 sha1 md5 checksum hash etag revision integrity request_id public_key".split()
_OTHER_NAMES = (
    "name title class type handler Note Subject status encoding label".split()
)
_LIVE_PATHS = [
    "",
    *"web crawl/2024/page src/app/main.py lib/client.js .env deploy/prod.yaml config.ini".split(),
]
_EXAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "fixtures/users.json",
    "yarn.lock",
]
_SYLLABLES = "an ber co der en fi gar he in ka le ment no or pre que ri sch ta th tion un ve wi".split()
_ALPHABETS = [
    "0123456789abcdef",
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
]


def generate_secret_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `rows` findings as (value, before, after, path, is_secret). Use another seed for an evaluation set."""
    generator = _FindingGenerator(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(rows)])
    )


class _FindingGenerator(random.Random):
    def finding(self) -> dict:
        is_secret = self.random() < 0.4
        value, (before, after) = self._secret() if is_secret else self._look_alike()
        path = self.choice(
            _EXAMPLE_PATHS
            if self.random() < (0.1 if is_secret else 0.3)
            else _LIVE_PATHS
        )
        if is_secret and path in _EXAMPLE_PATHS and self.random() < 0.7:
            is_secret, after = False, f"{after} # {self.choice(EXAMPLE_WORDS)}"
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, tuple[str, str]]:
        prefixed_key = f"{self._drawn(string.ascii_lowercase, 3)}_{self._drawn(_ALPHABETS[4], self.randint(24, 40))}"
        password = self._drawn(
            _ALPHABETS[4] + string.digits + "!#$%*", self.randint(8, 18)
        )
        return self.choice(
            [
                (self._generated(), self._assigned(_SECRET_NAMES)),
                (self._generated(), self._assigned(_SECRET_NAMES + _PASSWORD_NAMES)),
                (
                    self._generated(),
                    (self.choice([" Bearer ", "the key is ", "--token "]), ""),
                ),
                (
                    prefixed_key,
                    self.choice(
                        [self._in_prose(), self._assigned(_SECRET_NAMES + _OTHER_NAMES)]
                    ),
                ),
                (
                    self._drawn(self.choice(_ALPHABETS[3:]), self.choice([20, 32, 40])),
                    self._in_prose(),
                ),
                (password, self._assigned(_PASSWORD_NAMES)),
                (self._chosen_password(), self._assigned(_PASSWORD_NAMES)),
            ]
        )

    def _look_alike(self) -> tuple[str, tuple[str, str]]:
        words = self.choices(DICTIONARY, k=self.randint(3, 5))
        identifier = (
            words[0]
            + "".join(map(str.title, words[1:]))
            + self.choice(["", "", "2", "64"])
        )
        placeholder = self.choice(
            [
                "_".join(words).upper(),
                f"<{'-'.join(words)}>",
                f"${{{words[0].upper()}}}",
                self.choice("x*0") * self.randint(8, 40),
            ]
        )
        code = self.choice(
            [
                ".".join(words),
                f"{'_'.join(words[:2])}()",
                f"{words[0]}.{words[1]}[",
                identifier,
            ]
        )
        context = self.choice([self._in_prose(), self._assigned(_OTHER_NAMES)])
        return self.choice(
            [
                (self._generated(), self._assigned(_DIGEST_NAMES)),
                (
                    self._generated(),
                    (
                        f"{self._word()} {self.choice(_DIGEST_NAMES)} ",
                        f" {self._word()}",
                    ),
                ),
                (
                    self._drawn(self.choice(_ALPHABETS[:3]), self.choice([32, 40, 64])),
                    context,
                ),
                (str(uuid.UUID(int=self.getrandbits(128))), context),
                (self._drawn(string.digits, self.randint(16, 20)), context),
                ("/".join(words) + f"/v{self.randint(1, 9)}", context),
                (
                    self.choice("-_").join(
                        [*(self._word() for _ in range(3)), str(self.randint(1, 2030))]
                    ),
                    context,
                ),
                (self._word() + self._word().title() + self._word(), context),
                (identifier, context),
                (
                    self.choice([self._word(), self._word().title()]),
                    self._assigned(_OTHER_NAMES),
                ),
                (placeholder, self._assigned(_SECRET_NAMES + _PASSWORD_NAMES)),
                (code, self._assigned(_SECRET_NAMES + _PASSWORD_NAMES + _OTHER_NAMES)),
            ]
        )

    def _assigned(self, names: list[str]) -> tuple[str, str]:
        quote, (before, after) = self.choice(['"', '"', "'", ""]), self.choice(
            [self._in_prose(), ("", "")]
        )
        return (
            f"{before}{self.choice(names)}{self.choice([' = ', '=', ': '])}{quote}",
            quote + after,
        )

    def _in_prose(self) -> tuple[str, str]:
        return f"{self._word()} {self._word()} ", f" {self._word()} {self._word()}"

    def _chosen_password(self) -> str:
        return f"{self._word().title()}{self.randint(1, 9999)}{self.choice('!#$ ')}".strip()

    def _generated(self) -> str:
        return self._drawn(
            self.choice(_ALPHABETS), self.choice([20, 24, 32, 40, 40, 64, 120])
        )

    def _word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(3, 4)))

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
