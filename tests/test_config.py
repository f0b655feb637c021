"""Tests for layouts and YAML feed configuration."""

import pytest

from snapwake import DuplicateKeys, FeedPaths, HashMode, Layout, load_feed, parse_feed
from snapwake.errors import ConfigError
from snapwake.layout import stored_name

CONFIG_DOCUMENT = {
    "name": "stock",
    "currentTablePath": "lake/current",
    "newTablePath": "lake/new",
    "outputCSVPathPrefix": "out/stock",
    "columnsMetadata": [{"name": "id", "key": True}, {"name": "count", "key": None}],
}


def test_roles_follow_column_order_and_ignored_overrides_key():
    layout = Layout(["a", "b", "c", "d", "e"], keys=["d", "b", "a"], ignored=["e", "b"])
    assert (layout.keys, layout.tracked, layout.ignored) == (
        ("a", "d"),
        ("c",),
        ("b", "e"),
    )


@pytest.mark.parametrize(
    "name, stored",
    [
        ("Qty in Stock", "PCPQty_in_Stock"),
        ("Price, gross; {EUR}", "PCPPrice_gross_EUR_"),
        ("a.b-c=d", "PCPa.b-c=d"),
        ("no\xa0break\tbut tab", "PCPno\xa0break_but_tab"),
    ],
)
def test_stored_names_are_prefixed_and_sanitized(name, stored):
    assert stored_name(name) == stored


@pytest.mark.parametrize(
    "columns, keys, ignored, complaint",
    [
        (["a"], [], [], "no column is a key"),
        (["a"], ["a"], ["a"], "no column is a key"),
        (["a", ""], ["a"], [], "no name"),
        (["a b", "A,B"], ["a b"], [], "clash"),
        (["a", "KeyHash"], ["a"], [], "reserved"),
        (["a"], ["b"], [], "unknown columns"),
    ],
)
def test_invalid_layout_is_rejected(columns, keys, ignored, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Layout(columns, keys, ignored)


def test_omitted_settings_use_compatible_defaults():
    feed = parse_feed(CONFIG_DOCUMENT)
    assert feed.layout == Layout(["id", "count"], ["id"], hash_mode=HashMode.CONCAT)
    assert (feed.csv.header, feed.csv.single_file, feed.csv.multi_line) == (
        False,
        True,
        False,
    )
    assert feed.duplicate_keys is DuplicateKeys.PAIR


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"newTablePath": "lake/current/"}, "separate paths"),
        ({"newTablePath": "lake/current/next"}, "separate paths"),
        ({"outputCSVPathPrefix": "lake/current/changes"}, "cannot lie inside"),
        ({"newTablePath": ""}, "newTablePath"),
        ({"columnHeader": True}, "unknown settings"),
        ({"columnHeaders": "perhaps"}, "true or false"),
        ({"hashMode": "sha"}, "one of concat, framed"),
        ({"columnsMetadata": ["id"]}, "must be a mapping"),
        ({"columnsMetadata": None}, "needs a list"),
    ],
)
def test_invalid_config_is_rejected(change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_feed(CONFIG_DOCUMENT | change)


def test_yaml_names_load_as_strings_and_relative_paths_resolve_against_base_dir(
    tmp_path,
):
    (tmp_path / "feed.yaml").write_text(
        "---\nname: stock\ncolumnHeaders: Yes\ncurrentTablePath: now\n"
        "newTablePath: /abs/next\noutputCSVPathPrefix: hdfs://host/out\n"
        "columnsMetadata:\n- name: No\n  key: true\n- name: 2020\n  ignore:\n"
    )
    feed = load_feed(tmp_path / "feed.yaml", "/base")
    assert feed.layout.columns == ("No", "2020") and feed.csv.header
    assert feed.paths == FeedPaths("/base/now", "/abs/next", "hdfs://host/out")


@pytest.mark.parametrize("text", [None, "a: [", "- 1", ""])
def test_missing_or_invalid_config_error_includes_file_name(tmp_path, text):
    if text is not None:
        (tmp_path / "feed.yaml").write_text(text)
    with pytest.raises(ConfigError, match="feed.yaml"):
        load_feed(tmp_path / "feed.yaml")
