import re
import zlib

from pyspark.sql import functions as F

from faultline.functions.fields import fields_from_json
from faultline.models.queries import learn_log_templates
from faultline.models.templates import learn_templates, find_unparsed_lines
from faultline.operators.parse import parse_lines
from faultline.sources.dataset import Dataset
from tests.comparison import assert_rows, collect_rows
from tests.helpers import log_line, upload, utc

# The messages, operator names and valves in these tests are synthetic.
NAMES = ["ada", "bo", "cy", "di", "eli", "flo"]
VALVES = ["inlet", "outlet", "bypass", "drain", "relief"]


def test_recovers_templates_from_generated_lines(spark):
    lines = [
        f"2024-01-02 03:04:{n:02} WARN link lost, retry {n} of 99" for n in range(10)
    ]
    lines += [
        f"operator {name} closed valve {valve} by hand"
        for name in NAMES
        for valve in VALVES
    ]
    lines += [
        f"---- dump {n} {verb} ----" for n in range(3) for verb in ("begins", "ends")
    ]
    lines += [log_line(7), "", " \t"]
    assert_rows(
        learn_templates(find_unparsed_lines(upload(spark, lines))).select(
            "template", "n_lines"
        ),
        [
            ("<time> WARN link lost, retry <number> of <number>", 10),
            ("operator <word> closed valve <word> by hand", 30),
            ("---- dump <number> begins ----", 3),
            ("---- dump <number> ends ----", 3),
        ],
    )


def test_messages_with_unique_field_values_share_one_template(spark):
    tokens = [f"x{zlib.crc32(bytes([n])):08x}" for n in range(60)]
    lines = [
        f"session {session} opened from {host} on console"
        for session, host in zip(tokens[:30], tokens[30:])
    ]
    assert_rows(
        learn_templates(
            upload(spark, [*lines, "a lone message of seven plain words"])
        ).select("template", "n_lines"),
        [
            ("session <word> opened from <word> on console", 30),
            ("a lone message of seven plain words", 1),
        ],
    )


def test_short_messages_are_not_replaced_by_placeholders(spark):
    assert_rows(
        learn_templates(upload(spark, NAMES)).select("template"),
        [(name,) for name in NAMES],
    )


def test_inferred_fields_parse_unseen_line_in_new_format(spark):
    training_lines = [
        f"2024/05/0{n}T10:00:00 probe[{n}] pressure={n},5 valve {valve}"
        for n, valve in enumerate(VALVES, 1)
    ]
    (template,) = learn_templates(upload(spark, training_lines)).collect()
    unseen_df = upload(
        spark, ["2024/06/30T23:59:59  probe[0042] pressure=-1,25\tvalve spare"]
    )
    parsed_df = parse_lines(unseen_df, fields_from_json(template.fields))
    assert parsed_df.columns == ["event_timestamp", "probe", "pressure", "valve"]
    assert_rows(parsed_df, [(utc(2024, 6, 30, 23, 59, 59), 42, -1.25, "spare")])


def test_every_unparsed_line_is_counted_once_and_matched_by_a_pattern(spark, fleet):
    templates_df = learn_log_templates(spark, fleet)
    lines = [
        line
        for _, line in collect_rows(
            find_unparsed_lines(Dataset(spark, fleet).log_lines)
        )
    ]
    template_rows = sorted(
        collect_rows(templates_df.select("n_lines", "line_pattern")), reverse=True
    )
    patterns = [
        re.compile(pattern.removesuffix(r"\z"), re.ASCII)
        for _, pattern in template_rows
    ]
    assert sum(n_lines for n_lines, _ in template_rows) == len(lines)
    assert [
        line
        for line in lines
        if not any(pattern.fullmatch(line) for pattern in patterns)
    ] == []
    assert templates_df.filter(~F.regexp_like("example", "line_pattern")).isEmpty()
