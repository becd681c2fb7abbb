"""Queue client protocol and connection options."""

import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol, TypeVar

MAX_MESSAGES_PER_CALL = 10

Result = TypeVar("Result")


class Message(NamedTuple):
    """A received message. Each ``message_attributes`` value is a dict with ``string_value`` and ``data_type``."""

    message_id: str
    receipt_handle: str
    body: str | None
    md5_of_body: str | None = None
    attributes: dict[str, str | None] | None = None
    message_attributes: dict[str, dict[str, str | None] | None] | None = None
    md5_of_message_attributes: str | None = None


@dataclass(frozen=True)
class SendFailure:
    """The error returned for a message that the service rejected."""

    code: str = "Refused"


@dataclass(frozen=True, repr=False)
class Credentials:
    """An access key pair. Fields are omitted from ``repr`` so they cannot leak into logs or query plans."""

    key_id: str
    secret: str
    token: str | None = None


class QueueClient(Protocol):
    """Client interface for a queue service. Each call handles at most ``MAX_MESSAGES_PER_CALL`` messages."""

    def queue_url(self, queue_name: str) -> str:
        """Return the URL of a queue."""

    def receive(self, queue_url: str) -> Sequence[Message]:
        """Poll once. Messages are redelivered later unless they are deleted."""

    def delete(
        self, queue_url: str, receipt_handles: Sequence[str]
    ) -> Sequence[str | None]:
        """Delete messages. For each receipt handle, return an error code, or None on success."""

    def send(
        self, queue_url: str, bodies: Sequence[str], attributes: Sequence[dict] = ()
    ) -> Sequence[str | SendFailure]:
        """Send messages. For each body, return the new message ID or a :class:`SendFailure`.

        ``attributes`` holds each message's ``message_attributes`` and is passed only if at least one message has any.
        """

    def close(self) -> None:
        """Release the connection."""


ClientFactory = Callable[[str | None, Credentials | None], QueueClient]


class QueueError(RuntimeError):
    """Raised when a queue service call still fails after all retries."""


@dataclass(frozen=True)
class QueueOptions:
    """Queue selection and connection settings. The same region is used for reading, deleting and sending.

    :param queues: the queues to read; for recorded traffic, an empty sequence selects all queues
    :param region: the region of the queues; None uses the client default, or all regions for recorded traffic
    :param poll_pause_ms: the delay after each poll
    :param credentials: an access key pair, or a provider function that each executor calls whenever it connects;
        None uses the client default
    :param client_factory: builds a :class:`QueueClient` from the region and credentials; runs on the executors
    :param attempts: the maximum number of attempts per call; each retry uses a new connection
    :param retry_pause_ms: the backoff before the first retry; it doubles with each subsequent retry
    """

    queues: Sequence[str] = ()
    region: str | None = None
    poll_pause_ms: int = 0
    credentials: Credentials | Callable[[], Credentials] | None = field(
        default=None, repr=False
    )
    client_factory: ClientFactory | None = field(default=None, repr=False)
    attempts: int = 4
    retry_pause_ms: int = 200

    def __post_init__(self):
        if isinstance(self.queues, str):
            raise TypeError("queues is a list of names")
        if self.poll_pause_ms < 0 or self.retry_pause_ms < 0 or self.attempts < 1:
            raise ValueError(
                "pauses cannot be negative, and there has to be at least one attempt"
            )

    def pause_after_poll(self) -> None:
        """Sleep for ``poll_pause_ms``, if set."""
        if self.poll_pause_ms:
            time.sleep(self.poll_pause_ms / 1000)

    def pause_before(self, attempt: int) -> None:
        """Apply exponential backoff before a retry. ``attempt`` is zero-based."""
        if attempt:
            time.sleep(self.retry_pause_ms * 2 ** (attempt - 1) / 1000)


class Connection:
    """A per-task connection to the queue service that connects lazily and reconnects after every error."""

    def __init__(self, options: QueueOptions):
        self._options = options
        self._client: QueueClient | None = None
        self._urls: dict[str, str] = {}

    def call(self, action: Callable[[QueueClient], Result]) -> Result:
        """Run ``action`` with a client, retrying on errors. Raise :class:`QueueError` if every attempt fails."""
        for attempt in range(self._options.attempts):
            self._options.pause_before(attempt)
            try:
                if self._client is None:
                    self._client = self._connect()
                return action(self._client)
            except Exception as error:
                # Report only the exception type, because the client's error message may contain credentials.
                error_type = type(error).__name__
                self.close()
        raise QueueError(error_type)

    def queue_url(self, queue_name: str) -> str:
        """Return the URL of a queue, caching it after the first lookup."""
        if queue_name not in self._urls:
            self._urls[queue_name] = self.call(
                lambda client: client.queue_url(queue_name)
            )
        return self._urls[queue_name]

    def receive(self, queue_name: str) -> Sequence[Message]:
        """Poll a queue once."""
        queue_url = self.queue_url(queue_name)
        return self.call(lambda client: client.receive(queue_url))

    def close(self) -> None:
        """Close the client, suppressing any errors."""
        client, self._client = self._client, None
        if client is not None:
            with suppress(Exception):
                client.close()

    def _connect(self) -> QueueClient:
        options = self._options
        credentials = (
            options.credentials()
            if callable(options.credentials)
            else options.credentials
        )
        return options.client_factory(options.region, credentials)
