"""Configure access to a lake in an S3 bucket. Requires the ``hadoop-aws`` module on the cluster's classpath."""

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Resolves credentials from the environment, then the user's profile, then the container or instance role.
CREDENTIAL_CHAIN = "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"


def bucket_settings(
    bucket: str, region: str, requester_pays: bool = True
) -> dict[str, str]:
    """Return per-bucket Hadoop S3A settings. Other buckets, such as a mirror's, are not affected."""
    prefix = f"fs.s3a.bucket.{bucket}"
    return {
        f"{prefix}.endpoint.region": region,
        f"{prefix}.requester.pays.enabled": str(requester_pays).lower(),
        f"{prefix}.aws.credentials.provider": CREDENTIAL_CHAIN,
    }


def connect_bucket(
    spark: SparkSession, url: str, region: str, requester_pays: bool = True
) -> str:
    """Configure the session for the lake at an S3 URL and return the ``s3a://`` root to use as a source.

    Call this before the bucket is first accessed, because Hadoop caches its client. No access keys are
    handled here: each executor resolves its own credentials.
    """
    parsed_url = urlsplit(url)
    if parsed_url.scheme not in ("s3", "s3a") or not parsed_url.netloc:
        raise ValueError(f"{url!r} is not of the form s3://bucket/path")
    for key, value in bucket_settings(
        parsed_url.netloc, region, requester_pays
    ).items():
        spark.conf.set(key, value)
    return f"s3a://{parsed_url.netloc}{parsed_url.path.rstrip('/')}"
