"""Templates for results, emails and audit lines, and the expressions that render them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recipients and their email filters depend on these exact strings. `%s` is the date as yyyy-MM-dd.
# The TH1 tag marks the plain-text alert; TH2 marks the HTML alert built from a result document.
TEXT_NO_CHECKS_SUBJECT = "[DWH_ALERT][TH1] Chưa có dữ liệu kiểm tra table trong ngày %s"
TEXT_NO_CHECKS_BODY = (
    "TH1: Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày %s."
)
TEXT_ALERT_SUBJECT = "[DWH_ALERT][TH1] Data Quality Alert [%s]"
TEXT_ALERT_OPENING = "TH1: Spark phát hiện vấn đề dữ liệu trong ngày %s."
HTML_NO_CHECKS_SUBJECT = "[DWH_ALERT][TH2] Chưa có dữ liệu kiểm tra table trong ngày %s"
HTML_ALERT_SUBJECT = "[DWH_ALERT][TH2] Data Quality Alert [%s]"
RESULT_NO_FILE = "No data file"
RESULT_NO_CHECKS = "Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày %s"
RESULT_NO_FAILURES = "Data OK"
RESULT_EVALUATED = "TH2: Spark phát hiện vấn đề dữ liệu trong ngày %s"
NO_CHECKS_MARKER = "No data quality check records found"
NO_CHECKS_ENTRY = "No data quality check records found for %s"
UNRESOLVED_NO_CHECKS_SUBJECT = "Chưa có dữ liệu kiểm tra table trong ngày %s"
UNRESOLVED_ALERT_SUBJECT = "[DWH_ALERT] Thiếu dữ liệu trong ngày %s"
UNRESOLVED_COMPLETE_SUBJECT = "Dữ liệu trong ngày đã đủ - %s"

# Heading and caption for each of the two alert sections.
NO_DATA_SECTION = ("Status = NO_DATA", "Danh sách bảng thiếu dữ liệu:")
ERROR_DATA_SECTION = ("Status = ERROR_DATA", "Danh sách bảng có dữ liệu lỗi:")

# Audit line templates. The placeholders are table name, data date and schedule.
AUDIT_MATCH = "MATCH: %s missing data for %s is allowed by schedule %s"
AUDIT_UNMATCH = "UNMATCH: %s missing data for %s does not match %s"

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_template(template: str, *values: Column) -> Column:
    """Replace each `%s` with the next value cast to string. Return null if any value is null."""
    prefix, *segments = template.split("%s")
    parts = [F.lit(prefix)]
    for value, segment in zip(values, segments, strict=True):
        parts += [value.cast("string"), F.lit(segment)]
    return F.concat(*parts)


def text_alert_body(
    day: Column, no_data_tables: Column, error_data_tables: Column
) -> Column:
    """Render an opening sentence and a paragraph for each non-empty list, one table per line."""

    def render_section(titles: tuple[str, str], tables: Column) -> Column:
        return F.when(
            F.size(tables) > 0, F.concat_ws("\n", *map(F.lit, titles), tables)
        )

    return F.concat_ws(
        "\n\n",
        format_template(TEXT_ALERT_OPENING, day),
        render_section(NO_DATA_SECTION, no_data_tables),
        render_section(ERROR_DATA_SECTION, error_data_tables),
    )


def html_headline(message: Column, escape: bool = False) -> Column:
    message = F.coalesce(message, F.lit(""))
    return format_template("<h1>%s</h1>", escaped_html(message) if escape else message)


def html_sections(
    no_data_tables: Column, error_data_tables: Column, escape: bool = False
) -> Column:
    """Render an HTML heading, caption and bullet list for each non-empty list of tables."""

    def render_section(titles: tuple[str, str], tables: Column) -> Column:
        entries = F.transform(tables, escaped_html) if escape else tables
        markup = format_template(
            "<h2>%s</h2><p>%s</p><ul><li>%s</li></ul>",
            *map(F.lit, titles),
            F.array_join(entries, "</li><li>"),
        )
        return F.when(F.size(tables) > 0, markup)

    return F.concat_ws(
        "",
        render_section(NO_DATA_SECTION, no_data_tables),
        render_section(ERROR_DATA_SECTION, error_data_tables),
    )


def escaped_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
