"""Generate candidate PII spans and extract their format and context features.

Everything here is a Spark SQL expression. The patterns are possessive, bounded or anchored at the
start of a run, so matching takes linear time and cannot overflow the stack at any text length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from platetrace.llm.columns import bind, running

# PII kinds in order of precedence, with the keywords that precede each in English, German,
# French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|host|client|server|address|adresse|login|gateway",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    "secret": "token|secret|key|apikey|password|passwd|bearer|auth|passwort|clé|clave",
}
PII_KINDS = list(CONTEXT_KEYWORDS)
# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|part|item|ticket|ref|version|build|release|commit|"
    "checksum|sha1|sha256|md5|total|price|population|pages|published|updated|bestellung|rechnung|"
    "commande|facture|pedido|factura"
)
_UNITS = r"€|eur|usd|euros|dollars|km|kg|bytes|people|units|views|am|pm|utc"
_CONTEXT_CHARS = 32
_FEATURE_CHARS = 128


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. Matches that pass ``certain`` count as PII and bypass the model."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), weight_digit
    )
    has_valid_checksum = (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), has_valid_checksum
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 with the first four characters moved to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    has_valid_checksum = (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )
    return F.when(
        value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$"), has_valid_checksum
    ).otherwise(False)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_TOKEN_CHAR = "[A-Za-z0-9_+-]"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[a-z0-9-]++(?:{_DOT_PATTERN}[a-z0-9-]++){{1,5}}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w)",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])"
    ),
    CandidateGenerator(
        "secret", rf"(?<!{_TOKEN_CHAR})(?=[A-Za-z_+-]*+[0-9]|AKIA){_TOKEN_CHAR}{{20,}}+"
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return every generator's matches in a non-null text. Matches may overlap.

    Each is a struct of ``generator, kind, start, end, certain, value, before, after``. Offsets are
    zero-based code points and ``end`` is exclusive. Spark's regex extraction returns no offsets,
    so they are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def scan_pattern(content: Column, generator_id: int, pattern: str) -> Column:
        result = F.struct(
            F.lit(generator_id).alias("generator"),
            F.regexp_extract_all(content, F.lit(pattern), 0).alias("values"),
            F.split(content, pattern).alias("gaps"),
        )
        return F.when(content.rlike(pattern), result)

    def scan_all_patterns(content: Column) -> Column:
        return F.array(
            [
                scan_pattern(content, i, generator.pattern)
                for i, generator in enumerate(CANDIDATE_GENERATORS)
            ]
        )

    scans = F.filter(bind(text, scan_all_patterns), lambda result: result.isNotNull())
    return F.flatten(F.transform(scans, _locate_matches))


def features(candidate: Column) -> Column:
    """Return the candidate's feature vector as an array of doubles."""
    value = F.left(candidate["value"], F.lit(_FEATURE_CHARS))
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    generator_features = [
        candidate["generator"] == i for i in range(len(CANDIDATE_GENERATORS))
    ]
    format_features = [
        F.length(candidate["value"]),
        *map(
            count_matches,
            ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "[-_]", ":", "[0-9]+"),
        ),
        *map(value.rlike, ("^0", r"[\[({]", "::", "(?i) dot ", r"^\p{XDigit}+$")),
        value.rlike(r"^(19|20)[0-9]{2}\D|\D(19|20)[0-9]{2}$"),
        value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        value.rlike("^(AKIA|AIza|gh[opsu]_|[ps]k[-_]|xox[abp]-)"),
        _is_card(value),
        _is_iban(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(
                    candidate["kind"] == kind, is_preceded_by(CONTEXT_KEYWORDS[kind])
                )
                for kind in PII_KINDS
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        *map(
            before.rlike,
            (r"""[=:] ?["']?\z""", r"[$€£#] ?\z", r"[\w/][./-]?\z", r"[0-9] \z"),
        ),
        *map(after.rlike, (rf"^ ?(?:{_UNITS})(?!\p{{L}})", r"^[.,:/-]?\w", "^ [0-9]")),
    ]
    return F.array(
        [
            feature.cast("double")
            for feature in generator_features + format_features + context_features
        ]
    )


def _locate_matches(scan: Column) -> Column:
    generator_id = scan["generator"]
    values = scan["values"]
    gaps = scan["gaps"]
    context_chars = F.lit(_CONTEXT_CHARS)

    def build_candidate(end: Column, i: Column) -> Column:
        certainty_checks = [
            F.when(generator_id == index, generator.certain(values[i]))
            for index, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.certain
        ]
        return F.struct(
            generator_id.alias("generator"),
            F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
                generator_id
            ].alias("kind"),
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            F.coalesce(*certainty_checks, F.lit(False)).alias("certain"),
            values[i].alias("value"),
            F.right(gaps[i], context_chars).alias("before"),
            F.left(gaps[i + 1], context_chars).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(running(segment_lengths, operator.add), build_candidate)
