from faultline.operators.queries import parse_custom_fields
from faultline.quality import queries
from faultline.schemas import LINE_KEY
from tests.comparison import collect_rows


def test_recovered_timestamps_match_those_parsed_from_alternate_date_formats(
    spark, sample_fleet
):
    recovered_df, parsed_df = (
        query(spark, sample_fleet).select(*LINE_KEY, "event_timestamp").dropna()
        for query in (queries.recover_lost_timestamps, parse_custom_fields)
    )
    matches = [
        recovered == parsed
        for *_, recovered, parsed in collect_rows(
            recovered_df.join(parsed_df, list(LINE_KEY))
        )
    ]
    assert len(matches) > 100 and sum(matches) >= 0.9 * len(matches)
