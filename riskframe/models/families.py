"""Supported binary classification models. Each predicts ``label`` from the ``features`` vector.

The decision tree and random forest are regressors fitted to 0/1 labels. They choose the same
splits as Gini classifiers would. MLlib's classifiers, however, merge sibling leaves that predict the
same class, which erases most differences in risk when the classes are imbalanced.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from riskframe.operators.splits import SEED

MIN_LEAF_SIZE = 20


def logistic_regression(
    penalty: float = 0.0, l1_share: float = 0.0
) -> LogisticRegression:
    """Build a logistic regression with an intercept; any elastic-net penalty applies to standardised features."""
    return LogisticRegression(
        family="binomial", regParam=penalty, elasticNetParam=l1_share
    )


def probability_tree(max_depth: int = 5) -> DecisionTreeRegressor:
    """Build a decision tree in which each leaf predicts its positive-class rate."""
    return DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=MIN_LEAF_SIZE, seed=SEED
    )


def random_forest(n_trees: int = 20, max_depth: int = 6) -> RandomForestRegressor:
    """Build a forest that averages probability trees trained on bootstrap samples and random feature subsets."""
    return RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=MIN_LEAF_SIZE,
        seed=SEED,
    )


def boosted_trees(
    n_trees: int = 20, max_depth: int = 3, learning_rate: float = 0.2
) -> GBTClassifier:
    """Build a gradient-boosted classifier of shallow trees that minimises log loss."""
    return GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=MIN_LEAF_SIZE,
        seed=SEED,
    )


def neural_net(n_features: int, hidden_units: int = 8, max_iter: int = 30) -> Pipeline:
    """Build a pipeline that standardises features on the training data and fits an MLP with one hidden layer."""
    scaler = StandardScaler(
        inputCol="features", outputCol="standardized", withMean=True
    )
    network = MultilayerPerceptronClassifier(
        featuresCol="standardized",
        layers=[n_features, hidden_units, 2],
        maxIter=max_iter,
        blockSize=1024,
        seed=SEED,
    )
    return Pipeline(stages=[scaler, network])


def model_families(n_features: int) -> dict[str, Estimator]:
    """Return an estimator with default settings for each model family, simplest first."""
    return {
        "logistic": logistic_regression(),
        "tree": probability_tree(),
        "forest": random_forest(),
        "boosted": boosted_trees(),
        "neural": neural_net(n_features),
    }
