"""SQS client backed by the optional ``boto3`` dependency."""

from collections.abc import Sequence

from queuetide.sources.client import (
    MAX_MESSAGES_PER_CALL,
    Credentials,
    Message,
    SendFailure,
)

LONG_POLL_SECONDS = 1


class BotoClient:
    """A :class:`~queuetide.sources.client.QueueClient` for SQS. Pass the class itself as ``client_factory``."""

    def __init__(self, region: str | None, credentials: Credentials | None):
        try:
            import boto3
        except ImportError as error:
            raise ImportError(
                "install boto3 on the executors, or pass a client_factory of your own"
            ) from error
        credential_args = (
            (credentials.key_id, credentials.secret, credentials.token)
            if credentials
            else ()
        )
        self._service = boto3.Session(*credential_args, region_name=region).client(
            "sqs"
        )

    def queue_url(self, queue_name: str) -> str:
        return self._service.get_queue_url(QueueName=queue_name)["QueueUrl"]

    def receive(self, queue_url: str) -> list[Message]:
        response = self._service.receive_message(
            QueueUrl=queue_url,
            MaxNumberOfMessages=MAX_MESSAGES_PER_CALL,
            WaitTimeSeconds=LONG_POLL_SECONDS,
            AttributeNames=["All"],
            MessageAttributeNames=["All"],
        )
        return [_parse_message(entry) for entry in response.get("Messages", ())]

    def delete(
        self, queue_url: str, receipt_handles: Sequence[str]
    ) -> list[str | None]:
        entries = [
            {"Id": str(i), "ReceiptHandle": handle}
            for i, handle in enumerate(receipt_handles)
        ]
        response = self._service.delete_message_batch(
            QueueUrl=queue_url, Entries=entries
        )
        errors = {
            failure["Id"]: failure["Code"] for failure in response.get("Failed", ())
        }
        return [errors.get(entry["Id"]) for entry in entries]

    def send(
        self, queue_url: str, bodies: Sequence[str], attributes: Sequence[dict] = ()
    ) -> list[str | SendFailure]:
        entries = [{"Id": str(i), "MessageBody": body} for i, body in enumerate(bodies)]
        for entry, message_attributes in zip(entries, attributes):
            # SQS rejects attributes without a value, and binary values aren't stored.
            entry["MessageAttributes"] = {
                name: {
                    "StringValue": value["string_value"],
                    "DataType": value["data_type"],
                }
                for name, value in message_attributes.items()
                if value and value["string_value"]
            }
        response = self._service.send_message_batch(QueueUrl=queue_url, Entries=entries)
        results = {
            success["Id"]: success["MessageId"]
            for success in response.get("Successful", ())
        }
        results |= {
            failure["Id"]: SendFailure(failure["Code"])
            for failure in response.get("Failed", ())
        }
        return [results.get(entry["Id"], SendFailure()) for entry in entries]

    def close(self) -> None:
        self._service.close()


def _parse_message(entry: dict) -> Message:
    return Message(
        message_id=entry["MessageId"],
        receipt_handle=entry["ReceiptHandle"],
        body=entry.get("Body"),
        md5_of_body=entry.get("MD5OfBody"),
        attributes=entry.get("Attributes", {}),
        message_attributes={
            name: {
                "string_value": value.get("StringValue"),
                "data_type": value.get("DataType"),
            }
            for name, value in entry.get("MessageAttributes", {}).items()
        },
        md5_of_message_attributes=entry.get("MD5OfMessageAttributes"),
    )
