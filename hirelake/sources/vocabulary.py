"""Built-in skill vocabulary for deployments without a `skill_terms` table."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import TABLE_SCHEMAS

# Technical skills grouped by category, in priority order.
TECH_TERMS = (
    "python",
    "java",
    "javascript",
    "js",
    "c++",
    "c#",
    "ruby",
    "php",
    "swift",
    "kotlin",
    "sql",
    "nosql",
    "mongodb",
    "postgresql",
    "mysql",
    "oracle",
    "cassandra",
    "redis",
    "aws",
    "azure",
    "gcp",
    "cloud",
    "docker",
    "kubernetes",
    "k8s",
    "terraform",
    "ansible",
    "git",
    "github",
    "gitlab",
    "bitbucket",
    "jenkins",
    "ci/cd",
    "devops",
    "react",
    "angular",
    "vue",
    "node",
    "django",
    "flask",
    "spring",
    "laravel",
    "symfony",
    "html",
    "css",
    "sass",
    "less",
    "bootstrap",
    "tailwind",
    "tensorflow",
    "pytorch",
    "scikit-learn",
    "pandas",
    "numpy",
    "matplotlib",
    "hadoop",
    "spark",
    "kafka",
    "airflow",
    "nifi",
    "rest",
    "graphql",
    "soap",
    "api",
    "microservices",
    "soa",
    "agile",
    "scrum",
    "kanban",
    "jira",
    "confluence",
    "linux",
    "unix",
    "windows",
    "macos",
    "bash",
    "powershell",
    "mobile",
    "android",
    "ios",
    "react native",
    "flutter",
    "data science",
    "machine learning",
    "ml",
    "deep learning",
    "dl",
    "ai",
    "nlp",
    "data engineer",
    "data analyst",
    "bi",
    "business intelligence",
    "tableau",
    "power bi",
    "seo",
    "sem",
    "google analytics",
    "google ads",
    "facebook ads",
    "ux",
    "ui",
    "user experience",
    "user interface",
    "figma",
    "sketch",
    "adobe xd",
    "photoshop",
    "illustrator",
    "indesign",
    "after effects",
    "premiere pro",
)

# Spoken languages, each in French and in English.
LANGUAGE_TERMS = (
    "anglais",
    "english",
    "français",
    "french",
    "allemand",
    "german",
    "espagnol",
    "spanish",
    "italien",
    "italian",
    "chinois",
    "chinese",
    "japonais",
    "japanese",
    "russe",
    "russian",
    "arabe",
    "arabic",
)


def builtin_skill_terms(spark: SparkSession) -> DataFrame:
    """Return the built-in vocabulary as a DataFrame with the `skill_terms` schema."""
    terms_by_kind = {"tech": TECH_TERMS, "language": LANGUAGE_TERMS}
    terms = [
        (term, kind)
        for kind, kind_terms in terms_by_kind.items()
        for term in kind_terms
    ]
    return spark.createDataFrame(
        [(term_id, *term) for term_id, term in enumerate(terms, 1)],
        TABLE_SCHEMAS["skill_terms"],
    )
