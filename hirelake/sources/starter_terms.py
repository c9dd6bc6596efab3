"""A starter technology dictionary for teams that do not yet maintain their own."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.rows import literal_rows
from hirelake.sources.dataset import SCHEMAS, TERMS_TABLE

# Technologies common in data job postings, each mapped to a regex that matches it in lowercased text.
STARTER_TERMS = {
    "python": r"\bpython\b",
    "sql": r"\bsql\b",
    "spark": r"\bspark\b|\bpyspark\b",
    "databricks": r"\bdatabricks\b",
    "snowflake": r"\bsnowflake\b",
    "dbt": r"\bdbt\b",
    "airflow": r"\bairflow\b",
    "kafka": r"\bkafka\b",
    "lakeflow": r"\blakeflow\b",
    "delta_lake": r"\bdelta\s?lake\b",
    "unity_catalog": r"\bunity\s?catalog\b",
    "terraform": r"\bterraform\b",
    "kubernetes": r"\bkubernetes\b|\bk8s\b",
    "docker": r"\bdocker\b",
    "aws": r"\baws\b|\bamazon\s?web\s?services\b",
    "azure": r"\bazure\b",
    "gcp": r"\bgcp\b|\bgoogle\s?cloud\b",
    "power_bi": r"\bpower\s?bi\b",
    "tableau": r"\btableau\b",
    "looker": r"\blooker\b",
    "qlik": r"\bqlik\b",
    "pytorch": r"\bpytorch\b",
    "tensorflow": r"\btensorflow\b",
    "mlflow": r"\bmlflow\b",
    "scikit_learn": r"\bscikit-?learn\b|\bsklearn\b",
    "llm": r"\bllm(s)?\b|\blarge\s?language\s?model\b",
    "genai": r"\bgenai\b|\bgenerative\s?ai\b",
    "gpt": r"\bgpt-?\d?\b|\bchatgpt\b",
    "claude": r"\bclaude\b",
    "langchain": r"\blangchain\b",
    "rag": r"\brag\b|\bretrieval[\s-]augmented\b",
    "vector_database": r"\bvector\s?database\b|\bvector\s?store\b",
    "mcp": r"\bmcp\b|\bmodel\s?context\s?protocol\b",
    "agent_bricks": r"\bagent\s?bricks\b",
    "fivetran": r"\bfivetran\b",
    "airbyte": r"\bairbyte\b",
    "dagster": r"\bdagster\b",
    "looker_studio": r"\blooker\s?studio\b",
    "excel": r"\bexcel\b",
    "sap": r"\bsap\b",
    "salesforce": r"\bsalesforce\b",
    "r_language": r"\br\s?(programming|language|stats)\b|\brstudio\b",
    "scala": r"\bscala\b",
    "java": r"\bjava\b",
    "javascript": r"\bjavascript\b|\bjs\b",
    "react": r"\breact\b",
    "git": r"\bgit\b",
    "ci_cd": r"\bci[/\s]?cd\b",
    "docker_compose": r"\bdocker[\s-]compose\b",
    "etl": r"\betl\b",
    "elt": r"\belt\b",
    "data_warehouse": r"\bdata\s?warehouse\b",
    "data_lake": r"\bdata\s?lake\b",
    "data_mesh": r"\bdata\s?mesh\b",
}


def starter_terms(spark: SparkSession) -> DataFrame:
    rows = [
        {"canonical_term": term, "match_pattern": pattern}
        for term, pattern in STARTER_TERMS.items()
    ]
    return literal_rows(spark, rows, SCHEMAS[TERMS_TABLE])
