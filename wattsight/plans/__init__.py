"""Jobs: each takes ``(spark, tables_dir)``, reads the stored tables it needs
from that folder and returns its report as a lazy DataFrame."""
