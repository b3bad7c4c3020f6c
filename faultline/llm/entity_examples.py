"""Synthetic training data for the entity model, for use when no annotated data is available.

The model's features are token kinds rather than words, so templates filled with random strings cover everything
it can learn. All names, addresses and secrets are fictitious.
"""

from __future__ import annotations

import re
import string
from random import Random

from faultline.llm.entity_words import (
    CUE_WORDS,
    GIVEN_NAMES,
    STREET_AFTER,
    STREET_BEFORE,
    STREET_ENDINGS,
)
from faultline.llm.skip_chain import Example, Span

# First-mention templates, each paired with templates that repeat the entity without a cue. <kind:...> marks a span.
_REPEAT_MENTION_TEMPLATES = (
    "<name:{surname}>",
    "<name:{surname}>'s",
    "<name:{shouted}>",
    "<name:{surname}s>",
)
_FIRST_MENTION_TEMPLATES = (
    ("{Title}{dot} <name:{surname}>", _REPEAT_MENTION_TEMPLATES),
    ("{Title}{dot} <name:{forename} {surname}>", _REPEAT_MENTION_TEMPLATES),
    ("{Greeting}{comma} <name:{forename} {surname}>", _REPEAT_MENTION_TEMPLATES),
    ("{Greeting} <name:{surname}>,", _REPEAT_MENTION_TEMPLATES),
    ("{naming}{link}<name:{forename} {surname}>", _REPEAT_MENTION_TEMPLATES),
    ("{naming}{link}<name:{surname}>", _REPEAT_MENTION_TEMPLATES),
    ("<name:{given} {surname}>", _REPEAT_MENTION_TEMPLATES),
    ("<name:{given} {initial}. {surname}>", _REPEAT_MENTION_TEMPLATES),
    ("<name:{given}>", ("<name:{given}>",)),
    ("<address:{house} {Word} {street_after}>", ()),
    ("<address:{house} {Word} {surname} {street_after}>", ()),
    ("<address:{house} {street_before} {Word}>", ()),
    ("<address:{street_before} {Word} {house}>", ()),
    ("<address:{Word}{street_ending} {house}>", ()),
    (
        "{secret_word}{assignment}{quote}<secret:{password}>{quote}",
        ("<secret:{password}>",),
    ),
    ("{secret_word}{assignment}{quote}<secret:{plain_password}>{quote}", ()),
    ("{secret_word}{link}<secret:{password}>", ("<secret:{password}>",)),
    ("<secret:{key}>", ("<secret:{key}>",)),
    ("{account_word}{link}<account:{account}>", ("<account:{account}>",)),
    ("<account:{long_account}>", ("<account:{long_account}>",)),
)

# Hard negatives: templates that resemble those above but contain no PII.
_NEGATIVE_TEMPLATES = (
    *(
        "{Word}",
        "{Word} {surname}",
        "{surname} {Word} {surname} {surname}",
        "{shouted}!",
        "{shouted} {shouted}",
    ),
    *(
        "{house}",
        "{house} {Word}",
        "{Word} {house}",
        "{house}.{house}",
        "{account}",
        "{code}",
        "{initial}. {Word}",
    ),
    *(
        "{word}{assignment}{quote}{code}{quote}",
        "{word}{link}{Word}",
        "{quote}{Word}{quote}",
        "{street_after} {word}",
    ),
    *(
        "{secret_word} {word}",
        "{secret_word} {copula} {word}",
        "{secret_word}. {Word}",
        "{secret_word}, {word}",
    ),
    *(
        "{naming}. {Word}",
        "{naming} {word}",
        "{account_word}. {Word}",
        "{account_word} {house}",
        "{Greeting}. {Word}",
    ),
)

_ANNOTATION_PATTERN = re.compile(r"<(\w+):([^>]*)>")


def generate_synthetic_examples(n_texts: int = 1200, seed: int = 0) -> list[Example]:
    rng = Random(seed)
    return [_parse_annotations(_generate_annotated_text(rng)) for _ in range(n_texts)]


def _generate_annotated_text(rng: Random) -> str:
    phrases = []
    for first_mention, repeat_templates in rng.sample(
        _FIRST_MENTION_TEMPLATES, rng.randint(0, 3)
    ):
        values = _random_template_values(rng)
        repeat_mentions = (
            rng.choices(repeat_templates, k=rng.randint(0, 3))
            if repeat_templates
            else []
        )
        phrases += [
            template.format(**values) for template in (first_mention, *repeat_mentions)
        ]
    for negative_template in rng.sample(_NEGATIVE_TEMPLATES, 3):
        phrases += [
            negative_template.format(**_random_template_values(rng))
        ] * rng.choice((1, 1, 1, 2, 5))
    rng.shuffle(phrases)
    return "".join(_generate_sentence(rng, phrase) for phrase in phrases)


def _generate_sentence(rng: Random, phrase: str) -> str:
    def random_filler() -> list[str]:
        candidates = (
            _random_word(rng),
            _random_word(rng) + ",",
            _random_cue(rng, "function"),
            _random_cue(rng, "copula"),
        )
        return rng.choices(candidates, weights=(5, 1, 4, 1), k=rng.randint(0, 3))

    prefix = " ".join(random_filler()).capitalize()
    return " ".join([prefix, phrase, *random_filler()]).strip() + rng.choice(
        (". ", ". ", ".\n", "! ", "\n")
    )


def _random_template_values(rng: Random) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    surname = _random_word(rng).title()
    given_name = rng.choice(GIVEN_NAMES)
    code = _random_word(rng) + random_string(string.digits, 1, 4)
    key = random_string(string.hexdigits, 20, 40) + "a1"
    return {
        **{kind: _random_cue(rng, kind) for kind in CUE_WORDS},
        "Title": _random_cue(rng, "title").title(),
        "Greeting": _random_cue(rng, "greeting").title(),
        "word": _random_word(rng),
        "Word": _random_word(rng).title(),
        "given": given_name,
        "forename": rng.choice((given_name, _random_word(rng).title())),
        "initial": rng.choice("BCDEFGHJKLMNPRSTW"),
        "surname": surname,
        "shouted": surname.upper(),
        "house": random_string(string.digits, 1, 4),
        "street_after": rng.choice(STREET_AFTER).title(),
        "street_before": rng.choice(STREET_BEFORE),
        "street_ending": rng.choice(STREET_ENDINGS),
        "code": code,
        "key": key,
        "password": rng.choice((code, code, key, random_string(string.digits, 5, 8))),
        "plain_password": rng.choice((_random_word(rng), _random_word(rng).title())),
        "account": rng.choice(
            (
                random_string(string.digits, 6, 12),
                "X" + random_string(string.digits, 6, 9),
            )
        ),
        "long_account": rng.choice(("", "XX")) + random_string(string.digits, 16, 20),
        "dot": rng.choice((".", "")),
        "comma": rng.choice((",", "", ",\n")),
        "quote": rng.choice(("", '"', "'")),
        "assignment": rng.choice(("=", " = ", ": ")),
        "link": rng.choice((" ", ": ", f" {_random_cue(rng, 'copula')} ")),
    }


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8))) + "x"


def _random_cue(rng: Random, kind: str) -> str:
    return rng.choice(CUE_WORDS[kind].split())


def _parse_annotations(annotated_text: str) -> Example:
    text, *parts = _ANNOTATION_PATTERN.split(annotated_text)
    spans = []
    for kind, entity, trailing_text in zip(parts[0::3], parts[1::3], parts[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(entity)))
        text += entity + trailing_text
    return Example(text, spans)
