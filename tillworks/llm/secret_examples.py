"""Synthetic credentials and hard negatives, used to train the tagger to generalize beyond the fixed patterns.

All values are generated randomly at training time. None is a real secret.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

HEX = digits + "abcdef"
ALPHANUMERIC = ascii_letters + digits

# Common credential key names, and assignment syntax templates.
NAMES = """
    password passwd pwd pass passphrase secret client_secret secret_key private_key api_key apikey access_key
    token access_token auth_token credential db_password
""".split()
HARMLESS_NAMES = "name user host port path version mode title color id".split()
ASSIGNMENTS = [
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
]

# Published access token formats: prefix, alphabet and length of the random part.
TOKEN_SHAPES = [
    ("AKIA", ascii_uppercase + digits, 16),
    ("AIza", ALPHANUMERIC + "_-", 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC + "-", 48),
    ("", ALPHANUMERIC + "+/", 40),
    ("", HEX, 32),
    ("", HEX, 64),
    ("", HEX.upper(), 40),
]


def generate_credential(rng: Random) -> tuple[str, str, str]:
    """Generate a synthetic secret and return it as (left context, secret, right context)."""
    prefix, alphabet, length = rng.choice(TOKEN_SHAPES)
    token = prefix + _random_string(rng, alphabet, length)
    jwt = ".".join(
        "eyJ" + _random_string(rng, ALPHANUMERIC + "_-", rng.randint(16, 48))
        for _ in range(3)
    )
    if rng.random() < 0.4:
        return (
            rng.choice(["", "", "Bearer ", "Authorization: Bearer "]),
            rng.choice([token, token, jwt]),
            "",
        )
    password = _random_string(
        rng,
        rng.choice([HEX, ascii_lowercase + digits, ALPHANUMERIC]),
        rng.randint(8, 24),
    )
    base64_secret = _random_string(rng, ALPHANUMERIC + "+/", 22) + "=="
    before, after = rng.choice(ASSIGNMENTS)
    return (
        before.format(rng.choice(NAMES)),
        rng.choice([password, password, token, base64_secret]),
        after,
    )


def generate_hard_negative(rng: Random, word: str) -> str:
    """Generate harmless text that resembles a secret or its context. ``word`` is any ordinary word."""

    def random_digits(length: int) -> str:
        return _random_string(rng, digits, length)

    before, after = rng.choice(ASSIGNMENTS)
    return rng.choice(
        [
            f"{rng.choice(NAMES)} {word}",
            before.format(rng.choice(NAMES))
            + rng.choice(["", "None", "null", "true", "***", "$VALUE"])
            + after,
            before.format(rng.choice(HARMLESS_NAMES))
            + rng.choice([word, random_digits(4), word + random_digits(2)])
            + after,
            f"{word}.{random_digits(2)}@{word}{random_digits(1)}.example.com",
            f"https://example.com/{word}/{random_digits(4)}/{word}-{word}.html",
            rng.choice(
                [
                    random_digits(16),
                    f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
                    ".".join(map(random_digits, (3, 2, 3, 1))),
                ]
            ),
            rng.choice(
                [
                    f"{random_digits(4)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:00",
                    f"v{random_digits(1)}.{random_digits(2)}",
                ]
            ),
            rng.choice(["", "_", "-"]).join(
                [rng.choice([word, word.title(), word.upper()])] * 4
            ),
        ]
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
