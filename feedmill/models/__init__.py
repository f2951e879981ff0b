"""Training, persistence, prediction and scoring for support vector machines, boosted trees and linear models."""
