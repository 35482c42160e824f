"""Tests for prompts, model calls and coaching jobs. Replies and the API key are fake, and no service is contacted."""

import base64
import io
import json
import urllib.error
import uuid
from pathlib import Path
from unittest import mock

import pytest

from feltwork import schemas
from feltwork.errors import TemplateError
from feltwork.models.chat import DigestModel, HostedModel
from feltwork.operators.inference import Assistant
from feltwork.operators.prompts import (
    build_chat_request,
    with_image_data_url,
    render_prompt,
)
from feltwork.plans import coaching, profiles
from feltwork.sources import scratch
from feltwork.sources.catalog import ACTION_LOG
from feltwork.sources.tables import read_table
from tests.builders import action, table
from tests.compare import assert_rows_equal
from tests.stops import stopping_before


class PromptRecorder:
    """Build fake models that record every prompt. Prompts go to files because the models run in other processes."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir / "calls"
        self.folder.mkdir()

    def model(self, reply_fn=str.upper):
        calls_dir = self.folder

        def client(call):
            prompt = json.loads(call["request"])["messages"][0]["content"][0]["text"]
            (calls_dir / uuid.uuid4().hex).write_text(prompt)
            return reply_fn(prompt)

        return lambda: client

    def prompts(self) -> list[str]:
        return sorted(prompt_file.read_text() for prompt_file in self.folder.iterdir())


@pytest.fixture
def meter(tmp_path):
    return PromptRecorder(tmp_path)


def make_advice_requests(spark, *plays):
    return table(
        spark,
        [{"request_id": n, "play": play} for n, play in enumerate(plays)],
        schemas.ADVICE_REQUESTS,
    )


def screenshots(spark, *heroes):
    rows = [
        {"snapshot_id": n, "path": f"{n}.png", "hero": hero, "content": b"same"}
        for n, hero in enumerate(heroes)
    ]
    return table(spark, rows, schemas.SCREENSHOTS)


def test_template_with_unknown_placeholder_is_rejected(spark):
    with pytest.raises(TemplateError, match="mood"):
        render_prompt(make_advice_requests(spark), "{play} {mood}")


def test_image_round_trips_through_chat_request(spark):
    content = bytes(range(256)) * 9
    df = table(spark, [{"hero": 'a"\\\n', "content": content}], schemas.SCREENSHOTS)
    request = json.loads(
        build_chat_request(render_prompt(with_image_data_url(df), "Hi {hero}"), "small")
        .first()
        .request
    )
    image = {
        "type": "image_url",
        "image_url": {
            "url": f"data:image/png;base64,{base64.b64encode(content).decode()}"
        },
    }
    message = {
        "role": "user",
        "content": [{"type": "text", "text": 'Hi a"\\\n'}, image],
    }
    assert request == {"model": "small", "messages": [message]}


def test_interrupted_run_resumes_without_repeating_persisted_calls(spark, meter, out):
    plays = [f"play {n}" for n in range(9)]
    config = Assistant(meter.model(), tasks=2, threads=2, calls_per_write=5)
    with stopping_before("request_answers", skip=1):
        coaching.answer_requests(
            make_advice_requests(spark, *plays), config, out, "{play}"
        )
    assert 0 < len(meter.prompts()) < len(plays)
    replies_df = coaching.answer_requests(
        make_advice_requests(spark, *plays), config, out, "{play}"
    )
    assert_rows_equal(
        replies_df, [(n, play.upper(), None) for n, play in enumerate(plays)]
    )
    assert meter.prompts() == plays


def test_rerun_resends_only_failed_and_changed_requests(spark, meter, out):
    failing_config = Assistant(
        meter.model(lambda prompt: {"a": "yes", "c": "yes", "d": None}[prompt]), tasks=1
    )
    first_df = coaching.answer_requests(
        make_advice_requests(spark, "a", "b", "c", "d", None),
        failing_config,
        out,
        "{play}",
    )
    failures = [
        (1, None, "model_failed"),
        (3, None, "no_reply"),
        (4, None, "null_slot"),
    ]
    assert_rows_equal(first_df, [(0, "yes", None), (2, "yes", None), *failures])
    second_df = coaching.answer_requests(
        make_advice_requests(spark, "a", "b", "z"),
        Assistant(meter.model(), tasks=1),
        out,
        "{play}",
    )
    assert_rows_equal(second_df, [(0, "yes", None), (1, "B", None), (2, "Z", None)])
    assert meter.prompts() == ["a", "b", "b", "c", "d", "z"]


def test_duplicate_images_share_one_call_and_each_get_a_row(spark, meter, out):
    advice_df = coaching.advise_screenshots(
        screenshots(spark, "ash", "ash"), Assistant(meter.model()), out, "{hero}"
    )
    assert_rows_equal(advice_df, [(0, "0.png", "ASH", None), (1, "1.png", "ASH", None)])
    assert meter.prompts() == ["ash"]


@pytest.mark.parametrize("instalments", [1, 2])
def test_model_change_invalidates_cache_and_cached_rerun_writes_no_images(
    spark, meter, out, instalments
):
    screenshots_df = screenshots(spark, "ash", "elm")
    new_config = Assistant(meter.model(), calls_per_write=2 // instalments)
    coaching.advise_screenshots(screenshots_df, Assistant(DigestModel()), out, "{hero}")
    for writes_images in (instalments > 1, False):
        with mock.patch.object(scratch, "_write", wraps=scratch._write) as write_spy:
            advice_df = coaching.advise_screenshots(
                screenshots_df, new_config, out, "{hero}"
            )
        assert (
            any(
                {"request", "data_url"} & set(call.args[0].columns)
                for call in write_spy.mock_calls
            )
            == writes_images
        )
        assert (sorted(row.advice for row in advice_df.collect()), meter.prompts()) == (
            ["ASH", "ELM"],
            ["ash", "elm"],
        )
    models = (
        HostedModel("https://a.invalid"),
        HostedModel("https://b.invalid"),
        lambda: str.upper,
        lambda: str.lower,
    )
    assert len({Assistant(model).identity for model in models}) == 4


def test_description_only_mode_does_not_require_player_list(spark, meter, out):
    config = Assistant(meter.model(lambda _: "A quiet table."))
    descriptions_df = coaching.describe_tables(
        screenshots(spark, "ash"), config, out, list_players=False
    )
    assert_rows_equal(descriptions_df, [(0, "A quiet table.", None, None, None, None)])


def test_coaching_quarantines_failures_and_rerun_skips_persisted_calls(
    spark, meter, out
):
    history = [
        action(n, player, action="raises")
        for n, player in enumerate(["elm", "elm", "fir"])
    ]
    ACTION_LOG.at(spark, out).replace(table(spark, history, schemas.ACTION_LOG))
    profiles.publish_profiles(spark, out)
    player_info = {
        "player": ["elm", "fir", "stranger"],
        "stage": ["preflop"] * 3,
        "seat": ["BTN"] * 3,
    }
    describer = Assistant(
        meter.model(
            lambda hero: f"pot player_info = {player_info}" if hero == "ash" else "No."
        ),
        tasks=1,
    )
    adviser = Assistant(
        meter.model(lambda prompt: {"pot ": "POT", "elm 2 POT": "fold"}[prompt]),
        tasks=1,
    )
    for _ in range(2):
        advice_df = coaching.coach_from_screenshots(
            screenshots(spark, "ash", "oak"),
            describer,
            adviser,
            out,
            out,
            "{hero}",
            "{player} {n_raises} {situation}",
        )
    moves_df = advice_df.select("player", "optimal_move", "error")
    assert_rows_equal(moves_df, [("elm", "fold", None), ("fir", None, "model_failed")])
    assert meter.prompts() == [
        "ash",
        "elm 2 POT",
        "fir 1 POT",
        "fir 1 POT",
        "oak",
        "pot ",
    ]
    failure_schema = schemas.build_schema(path=schemas.STRING, error=schemas.STRING)
    assert_rows_equal(
        read_table(spark, f"{out}/undescribed_screenshots", failure_schema),
        [("1.png", "no_payload")],
    )


def make_http_error(status: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(
        "https://model.invalid", status, "refused", None, None
    )


def test_hosted_model_retries_only_transient_errors(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    client = HostedModel(
        "https://model.invalid", "MODEL_KEY", retries=2, first_pause_seconds=0
    )()
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "Fold."}}]}).encode()
    )
    with mock.patch(
        "urllib.request.urlopen",
        side_effect=[make_http_error(429), TimeoutError(), response],
    ) as mock_urlopen:
        assert client({"request": "{}"}) == "Fold."
    sent_request = mock_urlopen.call_args.args[0]
    assert (sent_request.data, sent_request.get_header("Authorization")) == (
        b"{}",
        "Bearer made-up-key",
    )
    for status, attempts in [(401, 1), (503, 3)]:
        with mock.patch(
            "urllib.request.urlopen", side_effect=make_http_error(status)
        ) as mock_urlopen, pytest.raises(OSError):
            client({"request": "{}"})
        assert mock_urlopen.call_count == attempts
