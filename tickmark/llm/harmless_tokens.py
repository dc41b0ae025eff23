"""Synthetic long tokens that are not credentials, used to calibrate the learned formats."""

import random
import uuid
from datetime import datetime, timedelta


def generate_benign_tokens(per_kind: int = 300) -> dict[str, list[str]]:
    """Generate a deterministic sample of each kind of token commonly found in text and logs."""
    rng = random.Random(0)

    def random_words(max_words: int = 6) -> list[str]:
        def random_syllable() -> str:
            return rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")

        syllable_counts = (rng.randint(1, 5) for _ in range(rng.randint(3, max_words)))
        return [
            "".join(random_syllable() for _ in range(count))
            for count in syllable_counts
        ]

    def random_number(max_digits: int) -> str:
        return str(rng.randrange(10 ** rng.randint(1, max_digits)))

    def random_uuid() -> str:
        return str(uuid.UUID(int=rng.getrandbits(128), version=4))

    def random_timestamp() -> str:
        timestamp = datetime(2000, 1, 1) + timedelta(seconds=rng.randrange(10**9))
        formats = ["%Y-%m-%dT%H.%M.%SZ", "%Y%m%dT%H%M%SZ", "%Y/%m/%d/%H"]
        return timestamp.strftime(rng.choice(formats))

    def random_camel_case() -> str:
        return "".join(map(str.capitalize, random_words())) + random_number(
            3
        ) * rng.randint(0, 1)

    generators = {
        "word": lambda: "".join(random_words()),
        "capitalised": lambda: "".join(random_words()).capitalize(),
        "capitals": lambda: rng.choice(["", "_"]).join(random_words()).upper(),
        "camel case": random_camel_case,
        "compound": lambda: rng.choice("-_./").join(random_words()),
        "path": lambda: f"{'.'.join(random_words(3))}/{random_number(4)}/{'-'.join(random_words())}-{random_number(8)}.html",
        "release": lambda: f"{'-'.join(random_words(3))}-{random_number(2)}.{random_number(2)}.{random_number(3)}-x86_64",
        "number": lambda: str(rng.getrandbits(rng.randint(54, 128))),
        "time": random_timestamp,
        "uuid": random_uuid,
        "capital uuid": lambda: random_uuid().upper(),
    }
    return {
        kind: [generate() for _ in range(per_kind)]
        for kind, generate in generators.items()
    }
