"""Registry of saved models."""

import json
import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from tallywatch.sources.folders import (
    exists,
    list_finished_folders,
    mark_finished,
    read_file,
    write_file,
)

log = logging.getLogger(__name__)
