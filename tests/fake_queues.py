"""A queue service made up for the tests: a folder with one file per message, which every task can reach.

The folder's path serves as the region, so a client built for the wrong region finds nothing.
"""

import sys
import uuid
from collections.abc import Iterable, Sequence
from itertools import islice
from pathlib import Path

from pyspark import cloudpickle

from queuetide.sources.client import (
    MAX_MESSAGES_PER_CALL,
    Credentials,
    Message,
    QueueOptions,
    SendFailure,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDELETABLE_BODY = "cannot be deleted"
UNSENDABLE_BODY = '"cannot be sent"'


class FakeClient:
    def __init__(self, region: str, credentials: Credentials | None):
        self._root = Path(region)
        self._credentials = credentials
        self._note(f"connect {credentials.key_id if credentials else 'anonymous'}")

    def queue_url(self, queue_name: str) -> str:
        if not (self._root / queue_name).is_dir():
            raise LookupError(
                f"no such queue for {vars(self._credentials) if self._credentials else 'anyone'}"
            )
        return str(self._root / queue_name)

    def receive(self, queue_url: str) -> list[Message]:
        self._call("receive")
        timeouts = len(list(self._root.glob("*.timeout")))
        claimed = (
            file
            for file in _list_undeleted_files(Path(queue_url), "*.body")
            if _mark(file, f".received{timeouts}")
        )
        attributes = {"SenderId": "tester"}, {
            "Priority": {"string_value": "1", "data_type": "Number"}
        }
        return [
            Message(file.stem, file.name, file.read_text("utf-8"), None, *attributes)
            for file in islice(claimed, MAX_MESSAGES_PER_CALL)
        ]

    def delete(
        self, queue_url: str, receipt_handles: Sequence[str]
    ) -> list[str | None]:
        self._call("delete", receipt_handles)
        errors = []
        for file in (Path(queue_url, handle) for handle in receipt_handles):
            errors.append(
                "Denied" if file.read_text("utf-8") == UNDELETABLE_BODY else None
            )
            if errors[-1] is None:
                _mark(file, ".deleted")
        return errors

    def send(
        self, queue_url: str, bodies: Sequence[str], attributes: Sequence[dict] = ()
    ) -> list[str | SendFailure]:
        self._call("send", bodies)
        for message_attributes in filter(None, attributes):
            self._note(f"attributes {message_attributes}")
        return [self._refusal(body) or _store(Path(queue_url), body) for body in bodies]

    def close(self) -> None:
        self._note("close")

    def _call(self, operation: str, entries: Sequence[str] = ()) -> None:
        assert len(entries) <= MAX_MESSAGES_PER_CALL
        self._note(operation)
        if self._takes_fault(operation):
            raise ConnectionError(operation)

    def _refusal(self, body: str) -> SendFailure | None:
        if body == UNSENDABLE_BODY:
            return SendFailure("InvalidContents")
        return SendFailure("Throttled") if self._takes_fault("refusal") else None

    def _takes_fault(self, fault_type: str) -> bool:
        return any(
            _mark(file, ".happened")
            for file in self._root.glob(f"{fault_type}-*.fault")
        )

    def _note(self, text: str) -> None:
        with (self._root / "calls.log").open("a") as log:
            log.write(f"{text}\n")


class FakeQueues:
    def __init__(self, root: Path, **queues: Iterable[str]):
        self.root = root
        for name, bodies in queues.items():
            (root / name).mkdir(parents=True)
            self.offer(name, bodies)
        self._names = list(queues)

    def offer(self, queue_name: str, bodies: Iterable[str]) -> None:
        for body in bodies:
            _store(self.root / queue_name, body)

    def options(self, **overrides) -> QueueOptions:
        defaults = {
            "queues": self._names,
            "region": str(self.root),
            "client_factory": FakeClient,
            "retry_pause_ms": 1,
        }
        return QueueOptions(**defaults | overrides)

    def fail(self, fault_type: str, times: int = 1) -> None:
        """Make the next ``receive``, ``delete`` or ``send`` calls raise, or use ``refusal`` to throttle sends."""
        for _ in range(times):
            (self.root / f"{fault_type}-{uuid.uuid4().hex}.fault").touch()

    def faults_to_come(self) -> int:
        return len(list(self.root.glob("*.fault"))) - len(
            list(self.root.glob("*.happened"))
        )

    def end_visibility_timeouts(self) -> None:
        """Make received but undeleted messages available for redelivery."""
        (self.root / f"{uuid.uuid4().hex}.timeout").touch()

    def bodies(self, queue_name: str = "*") -> list[str]:
        """Return the sorted bodies of undeleted messages."""
        return sorted(
            file.read_text("utf-8")
            for file in _list_undeleted_files(self.root, f"{queue_name}/*.body")
        )

    def calls(self) -> list[str]:
        return (self.root / "calls.log").read_text().splitlines()


def _list_undeleted_files(directory: Path, pattern: str) -> list[Path]:
    return [
        file
        for file in sorted(directory.glob(pattern))
        if not file.with_suffix(".deleted").exists()
    ]


def _store(queue_dir: Path, body: str) -> str:
    temp_file = queue_dir / uuid.uuid4().hex
    temp_file.write_text(body, "utf-8")
    return temp_file.rename(temp_file.with_suffix(".body")).stem


def _mark(file: Path, suffix: str) -> bool:
    """Atomically create a marker file next to ``file``. Return True only for the one task that creates it."""
    try:
        file.with_suffix(suffix).touch(exist_ok=False)
    except FileExistsError:
        return False
    return True
