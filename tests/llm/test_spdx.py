from tastebridge.llm.licenses import scan_licenses
from tastebridge.llm.spdx import from_spdx_markup, read_spdx_templates
from tests.llm.corpora import documents, prose

# Synthetic license template for these tests.
TEA_LICENSE = """<<beginOptional>>The Tea License<<endOptional>>
<<var;name="copyright";original="Copyright (c) <year> <owner>";match=".{0,5000}">>

You may share this <<var;name="work";original="software";match="software|reading matter">> [[freely]] if:
<<var;name="bullet";original="1.";match=".{0,3}">> you send <<var;name="owner";original="the author";match=".+">> thé
<<beginOptional;name="cake">> and cake<<endOptional>>.
"""


def test_spdx_markup_converts_to_optional_regions_alternatives_and_wildcards():
    assert from_spdx_markup(TEA_LICENSE) == (
        "[[ the tea license ]] <<variable:0-*>> you may share this <<software|reading matter>> freely if "
        "<<variable:0-2>> you send <<variable:0-*>> thé [[ and cake ]]"
    )


def test_scan_uses_templates_from_directory(spark, tmp_path):
    (tmp_path / "Tea-1.0.template.txt").write_text(TEA_LICENSE, "utf-8")
    (tmp_path / "README.md").write_text("<<endOptional>>")
    expected = {
        "You may share this software freely if you send thé.": ["tea-1.0"],
        "(c) Acme. You may share this READING MATTER freely if: a) you send Acme Ltd. thé and cake": [
            "tea-1.0"
        ],
        "You may share this music freely if you send thé.": [],
        "You may not share this software freely if you send thé.": [],
        f"You may share this software freely if you send {prose(1, 300)} thé.": [
            "tea-1.0"
        ],
        "You may share this software freely if and only if you send thé.": [],
    }
    scanned_df = scan_licenses(
        documents(list(enumerate(expected))), read_spdx_templates(spark, tmp_path)
    )
    assert dict(scanned_df.select("doc_id", "matches.label").collect()) == dict(
        enumerate(expected.values())
    )
