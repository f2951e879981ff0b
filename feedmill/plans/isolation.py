"""Calling native code on untrusted bytes without risking the task."""

from __future__ import annotations

import faulthandler
import os
import signal
import traceback
from collections.abc import Callable
from multiprocessing.connection import Connection, Pipe
from typing import Any, NoReturn


class ChildProcessCrash(Exception):
    """A call killed the process that made it."""


class ChildProcess:
    """Calls a function in a fork of this process, which lives until :meth:`close` or until a call kills it."""

    def __init__(self, function: Callable):
        self._function, self._pid = function, None

    def __call__(self, *arguments: Any) -> Any:
        """The function's result. An earlier call may have corrupted the child, so a crash counts only in a new one."""
        while True:
            is_new = self._pid is None
            if is_new:
                self._start()
            try:
                self._questions.send(arguments)
                result, failure = self._answers.recv()
            except (EOFError, OSError):
                status = self.close()
                if is_new:
                    raise ChildProcessCrash(
                        f"the process ended with status {status}"
                    ) from None
                continue
            if failure:
                raise RuntimeError(f"a call in a child process failed:\n{failure}")
            return result

    def close(self) -> int | None:
        """End the child, if there is one, and return its exit status."""
        if self._pid is None:
            return None
        pid, self._pid = self._pid, None
        self._questions.close()
        self._answers.close()
        os.kill(pid, signal.SIGKILL)
        return os.waitstatus_to_exitcode(os.waitpid(pid, 0)[1])

    def _start(self) -> None:
        (questions, self._questions), (self._answers, answers) = Pipe(
            duplex=False
        ), Pipe(duplex=False)
        self._pid = os.fork()
        if self._pid == 0:
            self._serve(questions, answers)
        questions.close()
        answers.close()

    def _serve(self, questions: Connection, answers: Connection) -> NoReturn:
        """Answer until the parent is gone. The child must never return into the task that it was copied from."""
        try:
            faulthandler.disable()
            self._questions.close()
            self._answers.close()
            while True:
                arguments = questions.recv()
                try:
                    outcome = self._function(*arguments), None
                except Exception:
                    outcome = None, traceback.format_exc()
                answers.send(outcome)
        finally:
            os._exit(0)
