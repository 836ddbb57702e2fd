"""Report and alert templates, rendered as column expressions over a run's summary row."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import format_amount
from tallyhouse.functions.reuse import reused

# Fixed message templates for finance staff. Placeholders refer to summary columns.
HEADLINE = "本次共对账{row_count}笔订单，来自{platforms}三个平台。其中："
MISSING_LINE = "- {missing_count}笔数据缺失，涉及金额约{missing_amount}元，集中在{missing_platforms}，建议优先联系支付渠道核实。"
NO_MISSING_LINE = "- 无数据缺失，所有订单均有支付记录。"
PENDING_LINE = "- {pending_count}笔待查，其中{order_id}到账比预期多{difference}元（{platform}，总额{total}元），建议核对相关平台报表。"
NO_PENDING_LINE = "- 无待查差异。"
ORPHAN_LINE = "- {orphan_count}笔孤儿流水（{orphan_amount}元），平台无此订单号，建议联系PingPong提供原始凭证。"
NO_ORPHAN_LINE = "- 无孤儿流水。"
CONCLUSION_LINE = "综合判断：{conclusion}"
MATCHED_LINE = "（其中{matched_count}笔对账匹配正常，无需关注。）"
CONCLUSIONS = {
    "missing": "最紧急的是{missing_count}笔数据缺失订单，涉及{missing_amount}元，建议今天内处理。",
    "orphan": "存在孤儿流水，建议联系支付渠道（PingPong）获取原始凭证。",
    "pending": "存在{pending_count}笔待查差异，需进一步核实，建议优先核查差异最大的订单。",
    "normal": "今日对账正常，无需人工干预。",
}
ALERTS = {
    "missing": (
        "🚨 对账异常告警\n"
        "数据缺失{missing_count}笔，涉及{missing_amount}元\n"
        "最紧急订单：{order_id}\n"
        "待查{pending_count}笔，孤儿流水{orphan_count}笔\n"
        "请登录系统查看完整报告。"
    ),
    "pending": "⚠️ 对账提醒\n待查差异{pending_count}笔，孤儿流水{orphan_count}笔\n建议登录系统查看详情。",
    "orphan": "⚠️ 对账提醒\n存在孤儿流水{orphan_count}笔\n建议联系PingPong获取原始凭证。",
    "normal": "✅ 今日对账正常，{row_count}笔订单全部匹配。",
}
FOOTER = (
    "总笔数: {row_count}  |  ✅ 匹配: {matched_count}  |  ⚠️ 手续费差异: {fee_count}  |  "
    "❌ 待查: {pending_count}  |  ❌ 数据缺失: {missing_count}  |  🕊️ 孤儿流水: {orphan_count}"
)
NO_ANOMALY_NOTICE = "🎉 无异常记录，所有差异均在阈值范围内。"
NO_ORPHAN_NOTICE = "🎉 无孤儿流水，支付侧记录均有对应的平台订单。"
ORPHAN_ADVICE = "待查明：该订单号在三个平台均无记录，建议联系支付渠道（PingPong）获取该笔流水的原始交易凭证，核实是否为其他店铺误入账。"
NO_WEBHOOK = "未配置Webhook"
NULL_ID_TEXT = "nan"
LIST_SEPARATOR = "、"

# Finding priority for each message, highest first. The two orderings differ intentionally.
CONCLUSION_PRIORITY = ("missing", "orphan", "pending")
ALERT_PRIORITY = ("missing", "pending", "orphan")


def render_template(template: str, **values: Column) -> Column:
    """Fill each placeholder from `values`, falling back to the column with the same name."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if field:
            parts.append(
                values[field] if field in values else F.col(field).cast("string")
            )
    return F.concat(*parts)


def severity() -> Column:
    """Return the run's alert level: 'missing', 'pending', 'orphan' or 'normal'."""
    return _select_text_by_priority(
        ALERT_PRIORITY, {level: F.lit(level) for level in ALERTS}
    )


@reused
def conclusion() -> Column:
    amount = format_amount("missing_amount")
    texts = {
        kind: render_template(text, missing_amount=amount)
        for kind, text in CONCLUSIONS.items()
    }
    return _select_text_by_priority(CONCLUSION_PRIORITY, texts)


@reused
def narrative() -> Column:
    """Render the plain-language report: a headline, one line per finding type and a conclusion."""
    missing_line = render_template(
        MISSING_LINE, missing_amount=format_amount("missing_amount")
    )
    pending_line = render_template(
        PENDING_LINE,
        order_id=_format_order_id("top_pending.order_id"),
        difference=format_amount(F.abs("top_pending.difference")),
        platform=F.col("top_pending.platform"),
        total=format_amount("top_pending.total"),
    )
    orphan_line = render_template(
        ORPHAN_LINE, orphan_amount=format_amount("orphan_amount")
    )
    return F.concat_ws(
        "\n",
        render_template(HEADLINE),
        F.lit(""),
        F.when(_has_finding("missing"), missing_line).otherwise(NO_MISSING_LINE),
        F.when(_has_finding("pending"), pending_line).otherwise(NO_PENDING_LINE),
        F.when(_has_finding("orphan"), orphan_line).otherwise(NO_ORPHAN_LINE),
        F.lit(""),
        render_template(CONCLUSION_LINE, conclusion=conclusion()),
        F.when(_has_finding("matched"), render_template(MATCHED_LINE)),
    )


@reused
def alert_message() -> Column:
    values = {
        "missing_amount": format_amount("missing_amount"),
        "order_id": _format_order_id("top_missing.order_id"),
    }
    texts = {level: render_template(text, **values) for level, text in ALERTS.items()}
    return _select_text_by_priority(ALERT_PRIORITY, texts)


def build_alert_payload(message: Column) -> Column:
    """Build the JSON request body for the chat webhooks."""
    content = F.struct(message.alias("text"))
    return F.to_json(
        F.struct(F.lit("text").alias("msg_type"), content.alias("content"))
    )


def _has_finding(finding: str) -> Column:
    return F.col(f"{finding}_count") > 0


def _select_text_by_priority(
    priority: tuple[str, ...], texts: dict[str, Column]
) -> Column:
    return F.coalesce(
        *[F.when(_has_finding(kind), texts[kind]) for kind in priority], texts["normal"]
    )


def _format_order_id(id_column: str) -> Column:
    return F.coalesce(id_column, F.lit(NULL_ID_TEXT))
