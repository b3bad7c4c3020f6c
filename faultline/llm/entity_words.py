"""Tokenization, word lists and token classification for the entity model."""

from __future__ import annotations

import re
import unicodedata

TOKEN_PATTERN = re.compile(r"(?:[OD]['’](?=[A-Z]))?\w+(?:-\w+)*|[^\w\s]|\n")

# English, German, French and Spanish context words that signal or accompany PII, grouped by kind.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof professor sir madam herr herrn frau monsieur madame mme mlle señor señora sr sra",
    "greeting": "dear hello hi regards sincerely thanks signed attn hallo lieber bonjour hola estimado estimada",
    "naming": "name surname named author patient heiße nachname nom appelle nombre apellido llamo",
    "copula": "is ist est es lautet number nummer numéro número",
    "secret_word": "password passwd pwd passphrase passcode secret token bearer apikey passwort kennwort contraseña",
    "account_word": "account iban ssn passport konto kontonummer compte cuenta pasaporte",
    "function": "the a an of and or to in on at by for with from as that this it he she we you they i my our your "
    "was are be not but if all der die das den dem und ein eine mit von zu im auf für nicht ich sie wir "
    "le la les un une de des du et en que qui pour dans par sur je nous vous el los las y del por con para una",
}

# Street types that follow or precede a street name, or form the suffix of a compound name.
STREET_AFTER = "street st road rd avenue ave lane drive boulevard square".split()
STREET_BEFORE = "rue calle avenida paseo".split()
STREET_ENDINGS = ("straße", "strasse", "gasse", "allee")

# Common given names in the same languages, excluding those that are also ordinary words.
GIVEN_NAMES = (
    "Adam Ahmed Alejandro Alexander Alice Amanda Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara "
    "Brian Camille Carlos Carmen Catherine Charles Christopher Claire Claudia Daniel David Diego Elena Elizabeth "
    "Emily Emma Eric Fatima Francisco François George Hannah Hans Helen Isabel Jacques James Jane Javier Jean "
    "Jennifer Jessica John Jorge Joseph José Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Louis Lucía Luis "
    "Lukas Manuel Margaret Maria Marie Mary María Matthew Michael Michel Miguel Mohammed Monika Nancy Nicolas Olivia "
    "Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel Richard Robert Sabine Sandra Sarah Sofia Sophie "
    "Stefan Steven Susan Thomas Ursula William Wolfgang"
).split()

# Token kinds that can be part of an entity, and connector kinds that can appear between a cue and its entity.
OPEN_KINDS = (
    *(
        "capitalised",
        "upper",
        "initial",
        "given",
        "street_after",
        "street_before",
        "street_name",
    ),
    *("short_number", "number", "long_number", "iban", "mixed", "key"),
)
CONNECTOR_KINDS = ("stop", "comma", "assignment", "quote", "copula", "line_end")
KINDS = (
    "edge",
    "other",
    "lower",
    *CONNECTOR_KINDS,
    *(kind for kind in CUE_WORDS if kind not in CONNECTOR_KINDS),
    *OPEN_KINDS,
)

_PUNCTUATION_BY_KIND = {
    "stop": ".",
    "comma": ",",
    "assignment": ":=",
    "quote": "\"'`“”‘’",
    "line_end": "\n",
}
_KIND_BY_TOKEN = {
    **{word: kind for kind, words in CUE_WORDS.items() for word in words.split()},
    **{char: kind for kind, chars in _PUNCTUATION_BY_KIND.items() for char in chars},
    **dict.fromkeys(STREET_BEFORE, "street_before"),
}
_KIND_BY_CAPITALISED_WORD = {
    **dict.fromkeys(GIVEN_NAMES, "given"),
    **{word.title(): "street_after" for word in STREET_AFTER},
}
_SECRET_SETTING = re.compile(r"[-_](?:key|token|secret|password)$")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{4}[0-9]{7}[A-Z0-9]{0,19}")
_SOCIAL_SECURITY = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")

# Matches access keys for common services by prefix.
_ACCESS_KEY = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|sk[-_]|xox[abp]-|AIza)[\w-]{16,}"
)


def classify_token(token: str) -> str:
    lowercased = token.lower()
    if lowercased in _KIND_BY_TOKEN:
        return _KIND_BY_TOKEN[lowercased]
    if not token.isalpha() and (kind := _classify_code_token(token, lowercased)):
        return kind
    if not token[0].isupper():
        return "lower" if token[0].isalpha() else "other"
    if token.isupper():
        return (
            "initial"
            if len(token) == 1
            else "key" if _ACCESS_KEY.fullmatch(token) else "upper"
        )
    if lowercased.endswith(STREET_ENDINGS):
        return "street_name"
    return _KIND_BY_CAPITALISED_WORD.get(token.partition("-")[0], "capitalised")


def likeness_key(token: str) -> str:
    """Normalize a token to a match key that ignores case, accents and a trailing "s"."""
    normalized = unicodedata.normalize("NFKD", token.casefold())
    if not normalized.isascii():
        normalized = "".join(
            char for char in normalized if not unicodedata.combining(char)
        )
    return normalized.removesuffix("s") if len(normalized) > 3 else normalized


def _classify_code_token(token: str, lowercased: str) -> str | None:
    if _SECRET_SETTING.search(lowercased):
        return "secret_word"
    if token.replace("-", "").isdigit():
        is_long = len(token.replace("-", "")) >= 14 or _SOCIAL_SECURITY.fullmatch(token)
        return (
            "long_number"
            if is_long
            else "short_number" if len(token) <= 4 else "number"
        )
    if _ACCESS_KEY.fullmatch(token):
        return "key"
    if any(map(str.isdigit, token)):
        has_long_segment = max(map(len, token.replace("_", "-").split("-"))) >= 20
        return (
            "iban" if _IBAN.fullmatch(token) else "key" if has_long_segment else "mixed"
        )
    return None
