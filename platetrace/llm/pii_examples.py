"""Generate synthetic labelled sentences for fitting a detector when no annotated data is available.

Every value is randomly generated from a format. Half are PII; the rest are hard negatives that
resemble it, such as order numbers, amounts, dates and checksums.
"""

import json
import string
from dataclasses import dataclass
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Character set for each format placeholder. In addition, % expands to a word and ~ to a year.
_ALPHABETS = {
    "#": string.digits,
    "!": string.digits[1:],
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


@dataclass(frozen=True)
class _ExampleTemplate:
    """Value formats with their prefixes and suffixes, each given as a pipe-delimited list."""

    kind: str | None
    formats: str
    leads: str = ""
    tails: str = ""


_CARD_FORMATS = "################|#### #### #### ####|####-####-####-####"
_DATE_FORMATS = "~-0!-1#|~-11-2#|1#.0!.~|!/2#/~|0!/1#/~|2#-0!-~|1#.0!.##"
_TOKEN_FORMATS = "|".join(
    placeholder * size for placeholder in "&*" for size in (24, 32, 40, 64)
)
_IBAN_FORMATS = "DE## #### #### #### #### ##|FR#########################|GB## ^^^^ #### #### #### ##"
_REFERENCE_PREFIXES = "order |Order no. |invoice #|tracking number |serial: |SKU |ticket |Rechnung |pedido "
_PII_TEMPLATES = (
    _ExampleTemplate(
        "email",
        "% [at] % [dot] com|%(at)%.org|%.% at % dot net|%{at}%{dot}de",
        "|email: ",
    ),
    _ExampleTemplate(
        "email", "%## @ %.com|%.% at %.org", "Contact |e-mail |write to |correo: "
    ),
    _ExampleTemplate(
        "ip",
        "2001:db8:&&&&::&&&|fe80::&&&:&&&&|" + "&&&&:" * 7 + "&&&&",
        "||IP |client ",
    ),
    _ExampleTemplate("card", _CARD_FORMATS, "||card |Visa: |Kreditkarte |carte no. "),
    _ExampleTemplate(
        "card",
        "####.####.####.####|3### ###### #####|3##############",
        "card |Amex |tarjeta ",
    ),
    _ExampleTemplate(
        "phone", "(!##) ###-####|!##-###-####|!##.###.####|0! ## ## ## ##|0!## #######"
    ),
    _ExampleTemplate(
        "phone",
        "(!##) ###-####|!## ### ###|0!#########|!#########|0!#/#######|!##-####|+!# ### ###",
        "phone: |Tel. |call |call me on |mobile |Fax |Telefon |teléfono ",
    ),
    _ExampleTemplate("ssn", "!##-##-####"),
    _ExampleTemplate(
        "ssn", "###-##-####|### ## ####|#########", "SSN |SSN: |social security number "
    ),
    _ExampleTemplate("iban", _IBAN_FORMATS, "|IBAN |account: |Konto "),
    _ExampleTemplate(
        "birthdate",
        _DATE_FORMATS,
        "born |born on |DOB: |date of birth |geboren am |née le ",
    ),
    _ExampleTemplate(
        "secret",
        _TOKEN_FORMATS,
        'token = "|api_key=|secret: |Bearer |password "|the key is ',
    ),
    _ExampleTemplate(
        "secret",
        "AKIA^^#^^^^#^^^^^#^^|AKIA" + "^" * 16 + "|ghp_" + "*" * 36,
        '||key = "',
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    _ExampleTemplate(
        None,
        f"{_CARD_FORMATS}|!##-###-####|###-##-####|0!#########|#########",
        _REFERENCE_PREFIXES,
    ),
    _ExampleTemplate(
        None, "978-#-###-#####-#|978##########|1############|!###########", "|ISBN "
    ),
    _ExampleTemplate(
        None,
        "!#####|!#######|!########|!#########|!## ### ###|!#.###.###",
        "||total |$",
    ),
    _ExampleTemplate(
        None,
        "!#######|!## ### ###|!## ### ### ###",
        "|about ",
        " people| km| EUR| bytes",
    ),
    _ExampleTemplate(
        None,
        "~-~|~ ~ ~ ~|!# !# !# !# !# !# !#|!##-!###|0.################|+!.###|+!# ###",
    ),
    _ExampleTemplate(
        None,
        "|".join(" ".join([part] * n) for part in ("#", "!#", "!##") for n in (14, 40)),
    ),
    _ExampleTemplate(None, "|".join("#" * size for size in (20, 24, 30, 60))),
    _ExampleTemplate(None, _DATE_FORMATS, "||on |published |updated: |am |le |since "),
    _ExampleTemplate(None, "1#:3#:2#|0#:1#:4#|!:2#:0#|dead::beef", "|at ", "| pm| UTC"),
    _ExampleTemplate(None, "!.#.!###.!##|1#.0.!####.#|!.!#.!#", "|version |build |v"),
    _ExampleTemplate(
        None,
        "&" * 32 + "|" + "&" * 40 + "|" + "&" * 64,
        "|commit |sha256: |checksum = ",
    ),
    _ExampleTemplate(
        None, "%-%-%-%-~|%_%_%_%_v#|&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&", "|/|see "
    ),
    _ExampleTemplate(None, "% at %.com|% at www.%.org|% at !.##|% at %.%"),
    _ExampleTemplate(
        None,
        "^^##########|^^## #### ####|^^##^^^^########|^^####################",
        "|part ",
    ),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Return ``count`` deterministically generated sentences as ``text, spans`` rows."""
    rng = Random(0)
    templates = (
        rng.choice(_PII_TEMPLATES if i % 2 else _HARD_NEGATIVE_TEMPLATES)
        for i in range(count)
    )
    sentences_json = json.dumps(
        [_generate_sentence(template, rng) for template in templates]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(sentences_json), _SCHEMA))
    )


def _generate_sentence(template: _ExampleTemplate, rng: Random) -> dict:
    def choose(choices: str) -> str:
        return rng.choice(choices.split("|"))

    def fill_format(fmt: str) -> str:
        return "".join(_fill_placeholder(char, rng) for char in fmt)

    value = fill_format(choose(template.formats))
    if template.kind == "iban":
        value = _with_check_digits(value)
    prefix = fill_format(
        choose("|% |% % % % |%, % % |%.\n|% %. |%!! |% (|% ~, % ")
    ) + choose(template.leads)
    suffix = (
        choose(template.tails)
        + '"' * prefix.endswith('"')
        + fill_format(choose("|.| % %|, %|. %|\n%|) %"))
    )
    span = {
        "kind": template.kind,
        "start": len(prefix),
        "end": len(prefix) + len(value),
    }
    return {"text": prefix + value + suffix, "spans": [span] if template.kind else []}


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    if placeholder == "%":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
    if placeholder == "~":
        return str(rng.randint(1930, 2030))
    return rng.choice(_ALPHABETS.get(placeholder, placeholder))


def _with_check_digits(iban: str) -> str:
    rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
    remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
    return f"{iban[:2]}{98 - remainder:02d}{iban[4:]}"
