"""Build chat alerts from run summaries and post them to webhooks."""

import json
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Thread
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import wording
from tallyhouse.session import register_pickle_by_value

FEISHU, DINGTALK = "feishu", "dingtalk"
TIMEOUT_SECONDS = 10.0
REQUESTS_PER_TASK = 16

# Response fields that each chat service sets to 0 on success, followed by the delivery statuses.
SUCCESS_FIELDS = {FEISHU: ("StatusCode", "code"), DINGTALK: ("errcode",)}
DELIVERED = "ok"
REJECTED_TEMPLATE = "refused by {channel}: {reply}"
ERROR_TEMPLATES = {
    HTTPError: "the webhook answered {error.code} {error.reason}",
    URLError: "no connection: {error.reason}",
    json.JSONDecodeError: "the reply is not JSON",
    Exception: "not delivered: {error}",
}

# Takes a URL, a JSON body and a timeout in seconds; returns the response text.
Transport = Callable[[str, str, float], str]


def build_alert_events(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build and route one alert per summary row, including normal runs, without sending it.

    The summary needs `alert_channel` and `has_webhook`. The webhook URL is a secret and is excluded
    from the events. `delivery_status` is null while an alert is pending.
    """
    channel = F.when(F.col("alert_channel") == DINGTALK, DINGTALK).otherwise(FEISHU)
    return summary.withColumn("message", wording.alert_message()).select(
        *scope,
        wording.severity().alias("severity"),
        "message",
        wording.build_alert_payload(F.col("message")).alias("payload_json"),
        channel.alias("channel"),
        F.when(~F.col("has_webhook"), wording.NO_WEBHOOK).alias("delivery_status"),
    )


def post_json(url: str, body: str, timeout: float) -> str:
    """POST JSON and return the response text. URLs come from data, so only HTTP(S) is allowed."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("the webhook is not an http or https address")
    request = Request(url, body.encode(), {"Content-Type": "application/json"})
    with urlopen(request, timeout=timeout) as response:
        return response.read().decode(errors="replace")


def deliver_alert_events(
    events: DataFrame,
    transport: Transport = post_json,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Post each pending event to its `webhook_url` and record the result in `delivery_status`.

    Executors send the requests every time the result is evaluated, so write it once and read it
    back. Failures are recorded, never raised. Task retries resend, so delivery is at-least-once.
    """
    is_pending = F.col("delivery_status").isNull()
    send_udf = _make_send_udf(transport, timeout)
    sent = (
        events.where(is_pending)
        .repartition(events.sparkSession.sparkContext.defaultParallelism)
        .withColumn("delivery_status", send_udf("channel", "webhook_url", "message"))
    )
    return sent.unionByName(events.where(~is_pending)).drop("webhook_url")


def send_alert(
    channel: str, url: str, message: str, transport: Transport, timeout: float
) -> str:
    """Post one alert in its channel's payload format and return the delivery status."""
    if channel == DINGTALK:
        body = {"msgtype": "text", "text": {"content": message}}
    else:
        body = {"msg_type": "text", "content": {"text": message}}
    try:
        response = _call_with_timeout(
            timeout, lambda: transport(url, json.dumps(body), timeout)
        )
        parsed = json.loads(response)
    except Exception as error:
        template = next(
            text
            for exc_type, text in ERROR_TEMPLATES.items()
            if isinstance(error, exc_type)
        )
        return template.format(error=error)
    if isinstance(parsed, dict) and 0 in map(parsed.get, SUCCESS_FIELDS[channel]):
        return DELIVERED
    return REJECTED_TEMPLATE.format(channel=channel, reply=response)


def _make_send_udf(transport: Transport, timeout: float) -> Callable[..., Column]:
    register_pickle_by_value()

    @F.pandas_udf("string")
    def send_batch(
        channels: pd.Series, urls: pd.Series, messages: pd.Series
    ) -> pd.Series:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            statuses = pool.map(
                lambda *alert: send_alert(*alert, transport, timeout),
                channels,
                urls,
                messages,
            )
            return pd.Series(list(statuses), dtype=object)

    return send_batch.asNondeterministic()


def _call_with_timeout(timeout: float, func: Callable[[], str]) -> str:
    """Apply an overall timeout; a socket timeout alone does not bound a slow-streaming response."""
    future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    worker = Thread(target=run, daemon=True)
    worker.start()
    worker.join(timeout)
    if not future.done():
        raise TimeoutError(f"no reply within {timeout:g} seconds")
    return future.result()
