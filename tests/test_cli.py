"""The command lines, run as a user would, in their own processes."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str, cwd: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", *args], cwd=cwd, env=env, capture_output=True,
                          text=True, timeout=600)


def test_word_count_job_and_refusal(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("b a\r\na\n")
    done = run("crawltally.plans.jobs", "word-count", "in", "out", cwd=str(tmp_path))
    assert done.returncode == 0, done.stderr
    part = [n for n in os.listdir(tmp_path / "out") if n.startswith("part-")]
    assert "".join((tmp_path / "out" / n).read_text() for n in sorted(part)) == "a\t2\nb\t1\n"
    again = run("crawltally.plans.jobs", "word-count", "in", "out", cwd=str(tmp_path))
    assert again.returncode == 1 and "already exists" in again.stderr


def test_stream_command_resumes_and_exports(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1.txt").write_text("x y\n")
    first = run("crawltally.streaming", "word-count", "inbox", "table", "ckpt", "--once", cwd=str(tmp_path))
    assert first.returncode == 0, first.stderr
    (inbox / "2.txt").write_text("y\n")
    second = run("crawltally.streaming", "word-count", "inbox", "table", "ckpt", "--once", cwd=str(tmp_path))
    assert second.returncode == 0, second.stderr
    export = run("crawltally.streaming", "export", "word-count", "table", "out", cwd=str(tmp_path))
    assert export.returncode == 0, export.stderr
    part = [n for n in os.listdir(tmp_path / "out") if n.startswith("part-")]
    assert "".join((tmp_path / "out" / n).read_text() for n in sorted(part)) == "x\t1\ny\t2\n"
