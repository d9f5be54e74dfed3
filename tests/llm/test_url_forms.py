"""Test URL normalization against an iterative reference. All URLs and users are synthetic."""

import re
from itertools import product
from urllib.parse import quote

from chandlery.llm.url_filter import classify_urls, parse_rules
from chandlery.llm.url_forms import normalize_host, normalize_path
from tests.llm.test_url_filter import create_pages_df


def reference_remove_dot_segments(path: str) -> str:
    """Remove dot segments from left to right; `..` also removes the preceding segment."""
    while match := re.search(r"/(\.\.?)(/|\Z)", path):
        prefix = path[: match.start()]
        prefix = prefix.rpartition("/")[0] if match[1] == ".." else prefix
        path = f"{prefix}/{path[match.end() :]}"
    return path or "/"


def test_normalize_path_matches_reference_for_all_short_paths():
    segments = ("/a", "/", "/.", "/..", "/%2e%2E", "/.é+")
    for path in (
        "".join(parts)
        for length in range(6)
        for parts in product(segments, repeat=length)
    ):
        assert normalize_path(path) == reference_remove_dot_segments(
            path.replace("%2e%2E", "..")
        )
    assert normalize_path("/a" * 200_000 + "/.." * 199_999) == "/a/"


def test_only_unreserved_characters_are_percent_decoded():
    for code in range(256):
        assert normalize_path(f"/x%{code:02X}") == "/x" + quote(bytes([code]), safe="")
    assert normalize_path("/%/%4/%zz%6a/%2541") == "/%/%4/%zzj/%2541"


def test_normalize_host_strips_userinfo_port_and_trailing_dot():
    expected = {
        "name:word@at@Site.test.:8080": "site.test",
        "%53ite%2Etest:": "site.test",
        "[::1]:80": "[::1]",
        "[::1]": "[::1]",
        "a%40b%23": "a%40b%23",
        "": "",
    }

    assert {host: normalize_host(host) for host in expected} == expected


def test_obfuscated_urls_cannot_bypass_rules(spark):
    rules = parse_rules(
        ["block site.test/private/", "allow site.test/open/", "block bare.test/"]
    )
    obfuscated_urls = [
        "https://site.test:443/private/",
        "https://open.test@site.test/private/",
        "https://site.test./private/",
        "https://site.test/%70rivate/",
        "https://site.test/open/%2e%2e/private/",
        "https://bare.test?page=1",
    ]
    pages_df = create_pages_df(
        spark, [*obfuscated_urls, None, "https://site.test/private/../open/"]
    )

    def get_blocked_ids(**options) -> list[int]:
        classified_rows = classify_urls(pages_df, rules, **options).collect()
        return sorted(row.page_id for row in classified_rows if row.verdict == "block")

    assert get_blocked_ids() == list(range(len(obfuscated_urls)))
    assert get_blocked_ids(as_spelled=True) == [len(obfuscated_urls) + 1]
