"""The three classifiers: posterior curves, boosted trees and a neural network."""
