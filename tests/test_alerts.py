"""Tests for alert delivery. All URLs and responses are fake; no connection is opened."""

import io
import json
import time
from pathlib import Path
from urllib.error import HTTPError, URLError
from uuid import uuid4

import pytest

from tallyhouse.operators import alerts
from tallyhouse.plans.publishing import DELIVERIES, Webhook
from tallyhouse.plans.run import reconcile_run
from tallyhouse.plans.shops import deliver_shop_alerts
from tallyhouse.storage.runs import read_published
from tests.support.compare import collect_rows
from tests.support.tables import make_order_line, make_payment

WEBHOOK_URL = "https://chat.example.invalid/hook"
RUN_ID = "20260701_020000"


@pytest.fixture
def mailbox(tmp_path_factory):
    """Return a fake transport that records requests on disk and a function that lists them."""
    requests_dir = str(tmp_path_factory.mktemp("posts"))

    def transport(url, body, timeout):
        Path(requests_dir, uuid4().hex).write_text(
            json.dumps([url, json.loads(body), timeout])
        )
        if not url.startswith("https"):
            raise URLError("no such host")
        return '{"code": 0}'

    return transport, lambda: [
        json.loads(file.read_text()) for file in Path(requests_dir).iterdir()
    ]


@pytest.mark.parametrize(
    ("channel", "outcome", "status"),
    [
        ("feishu", '{"code": 0}', "ok"),
        ("feishu", '{"StatusCode": 0}', "ok"),
        ("feishu", '{"errcode": 0}', 'refused by feishu: {"errcode": 0}'),
        ("dingtalk", '{"errcode": 0}', "ok"),
        ("dingtalk", '{"errcode": 31}', 'refused by dingtalk: {"errcode": 31}'),
        (
            "feishu",
            HTTPError(WEBHOOK_URL, 503, "Busy", None, None),
            "the webhook answered 503 Busy",
        ),
        ("feishu", URLError("refused"), "no connection: refused"),
        ("feishu", "<html>", "the reply is not JSON"),
        ("feishu", "0", "refused by feishu: 0"),
    ],
)
def test_send_alert_maps_responses_and_errors_to_status(channel, outcome, status):
    def transport(url, body, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    assert alerts.send_alert(channel, WEBHOOK_URL, "{}", transport, 1) == status


def test_send_alert_times_out_on_unresponsive_webhook():
    start_time = time.monotonic()
    status = alerts.send_alert(
        "feishu", WEBHOOK_URL, "{}", lambda *args: time.sleep(30), 0.1
    )
    assert status == "not delivered: no reply within 0.1 seconds"
    assert time.monotonic() - start_time < 10


def test_post_json_sends_json_and_rejects_non_http_urls(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        content_type = request.get_header("Content-type")
        requests.append((request.get_method(), content_type, request.data, timeout))
        return io.BytesIO(b"{}")

    monkeypatch.setattr(alerts, "urlopen", fake_urlopen)
    assert alerts.post_json(WEBHOOK_URL, '"好"', 10) == "{}"
    with pytest.raises(ValueError, match="http"):
        alerts.post_json("file:///somewhere", "{}", 10)
    assert requests == [("POST", "application/json", '"好"'.encode(), 10)]


def test_shop_alerts_are_posted_once_and_failures_are_recorded(
    spark, odd_dir, tmp_path, mailbox
):
    transport, get_requests = mailbox
    for _ in range(2):
        deliveries_df = deliver_shop_alerts(spark, odd_dir, tmp_path, RUN_ID, transport)
    statuses = dict(collect_rows(deliveries_df.select("shop_id", "delivery_status")))
    assert statuses.pop(1) == "ok"
    assert statuses.pop(2) == 'refused by dingtalk: {"code": 0}'
    assert statuses.pop(3) == "no connection: no such host"
    assert set(statuses.values()) == {"未配置Webhook"}
    assert [timeout for _, _, timeout in get_requests()] == [10] * 3
    payload_keys = sorted(sorted(body) for _, body, _ in get_requests())
    assert payload_keys == [
        ["content", "msg_type"],
        ["content", "msg_type"],
        ["msgtype", "text"],
    ]


def test_run_without_discrepancies_still_posts_alert(spark, books, tmp_path, mailbox):
    transport, get_requests = mailbox
    data_dir = books([make_order_line("A", "10")], [make_payment("A", "9.50", "0.50")])
    reconcile_run(
        spark, data_dir, tmp_path, webhook=Webhook(WEBHOOK_URL, transport=transport)
    )
    assert get_requests() == [
        [
            WEBHOOK_URL,
            {
                "msg_type": "text",
                "content": {"text": "✅ 今日对账正常，1笔订单全部匹配。"},
            },
            10,
        ]
    ]
    (delivery,) = read_published(spark, tmp_path, DELIVERIES).collect()
    assert delivery.delivery_status == "ok"
    assert WEBHOOK_URL not in delivery
