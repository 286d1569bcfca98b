"""Tests for the CLI and the settings file."""

import pytest

from clipshelf import Eligibility, Settings
from clipshelf.cli import build_parser, get_entry_points, main
from tests.helpers import collect_tuples, write_inputs
from tests.rows import make_offer, product


@pytest.fixture(autouse=True)
def restore_time_zone(configure):
    """Restore the shared session's time zone so the CLI's UTC setting does not leak into other tests."""
    configure({"spark.sql.session.timeZone": "UTC"})


def test_every_entry_point_is_a_documented_command():
    usage = build_parser().format_help()
    assert all(
        name in usage and function.__doc__
        for name, function in get_entry_points().items()
    )


def test_options_and_settings_are_passed_to_entry_point(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        offers=[make_offer(number, historical_sold=number) for number in range(1, 6)],
    )
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "result")
    settings_path.write_text("[eligibility]\nmin_sold = 2\n")
    main(
        [
            "first_eligible_offers",
            inputs,
            "--count",
            "2",
            "--settings",
            str(settings_path),
            "--output",
            output_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path), "offer_id", "skipped") == [
        (2, 1),
        (3, 1),
    ]


def test_report_reads_job_output_from_store(tmp_path, store, capsys):
    inputs = write_inputs(
        tmp_path,
        products=[product(row, keyword="kettle", is_uploaded=True) for row in range(3)],
    )
    main(["reset_uploaded", inputs, "--store", store, "--account", "ann"])
    main(["open_product_groups", inputs])
    assert "kettle" not in capsys.readouterr().out
    main(["open_product_groups", inputs, "--store", store])
    assert "kettle" in capsys.readouterr().out


def test_settings_file_overrides_only_given_keys_and_rejects_unknown_keys(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[eligibility]\nmin_rating = 4.0\n")
    assert Settings.from_toml(str(settings_path)) == Settings(
        eligibility=Eligibility(min_rating=4.0)
    )
    for typo in ("[eligibilty]\n", "[eligibility]\nmin_ratng = 4.0\n"):
        settings_path.write_text(typo)
        with pytest.raises((ValueError, TypeError), match="eligibilty|min_ratng"):
            Settings.from_toml(str(settings_path))


def test_unreadable_settings_file_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "eligible_offers",
                str(tmp_path),
                "--settings",
                str(tmp_path / "absent.toml"),
            ]
        )
    assert "No such file" in capsys.readouterr().err
