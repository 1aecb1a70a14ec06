from wayline.cli import main
from wayline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
