"""Generate synthetic PII and hard negatives to inject into training snippets.

A corpus has few labelled values, and regex-derived labels never cover the formats that the patterns miss.
Injected values teach the tagger those formats in the context of real corpus text. All values are random.
"""

import string
from random import Random

from riskframe.llm.pii.patterns import PII_KINDS, luhn_sum

# In a template, # is a placeholder for a digit and % for a hexadecimal digit.
_PHONE_TEMPLATES = (
    "+# (###) ###-####",
    "+# ###-###-####",
    "+## ## #### ####",
    "+## # ## ## ## ##",
    "+## ### #######",
    "+###########",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
)
_CARD_TEMPLATES = (
    "################",
    "###############",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
)
_IPV6_TEMPLATES = (
    "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    "%%%%:%%%::%%%%:%%%:%%%%",
    "%%%%:%%%:%%::%",
)
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "####",
    "######",
    "#.#",
    "#.##.#",
    "##.##.####",
    "####-##-##",
    "####-##-## ##:##:##",
    "#,###,###.##",
    "(####)",
    "####-####",
    "+##",
    "978-#-###-#####-#",
    "%" * 12,
    f'"{"%" * 40}"',
)


def generate_synthetic_value(rng: Random) -> tuple[str | None, str]:
    """Return a PII kind and a value of that kind, or None and a hard negative (a number or name that isn't PII)."""
    match kind := rng.choice((*PII_KINDS, None)):
        case "email":
            return kind, _random_email(rng)
        case "ip" if rng.random() < 0.7:
            return kind, ".".join(
                str(rng.randrange(rng.choice((10, 100, 256, 256)))) for _ in range(4)
            )
        case "ip":
            return kind, _fill_random_template(rng, _IPV6_TEMPLATES)
        case "card":
            payload = _fill_random_template(rng, _CARD_TEMPLATES)[:-1]
            return kind, payload + str(
                -luhn_sum("".join(filter(str.isdigit, payload)) + "0") % 10
            )
        case "phone":
            return kind, _fill_random_template(rng, _PHONE_TEMPLATES)
        case _ if rng.random() < 0.2:
            return None, rng.choice(
                (
                    f"www.{_random_name(rng)}.com",
                    f"@{_random_name(rng)}",
                    f"{_random_name(rng)}.txt",
                )
            )
        case _:
            return None, _fill_random_template(rng, _HARD_NEGATIVE_TEMPLATES)


def _fill_random_template(rng: Random, templates: tuple[str, ...]) -> str:
    alphabets = {"#": string.digits, "%": "0123456789abcdef"}
    return "".join(
        rng.choice(alphabets.get(char, char)) for char in rng.choice(templates)
    )


def _random_name(rng: Random, letters: str = string.ascii_lowercase) -> str:
    return "".join(rng.choices(letters, k=rng.randint(2, 9)))


def _random_email(rng: Random) -> str:
    letters = string.ascii_lowercase + rng.choice(("", "äéñöüç"))
    suffix = rng.choice(
        (
            "",
            f".{_random_name(rng, letters)}",
            f"_{_random_name(rng)}",
            f".{rng.randrange(100)}",
            "7",
        )
    )
    at, dot = rng.choice(
        (*[("@", ".")] * 4, (" [at] ", " [dot] "), ("(at)", "."), ("[at]", "[dot]"))
    )
    domain_labels = [
        _random_name(rng) + rng.choice(("", "", "1", "-x"))
        for _ in range(rng.randint(1, 2))
    ]
    return (
        _random_name(rng, letters)
        + suffix
        + at
        + dot.join([*domain_labels, rng.choice(("com", "org", "net", "de", "info"))])
    )
